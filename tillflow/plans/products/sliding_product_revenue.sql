SELECT time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(back) AS window_start, product,
    count(*) AS purchases, sum(amount) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM purchase_rows)
WHERE product IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
