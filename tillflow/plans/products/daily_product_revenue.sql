SELECT CAST(event_time AS DATE) AS sale_date, product, count(*) AS purchases,
    sum(amount) AS revenue, avg(amount) AS average
FROM distinct_purchases
WHERE event_time IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
