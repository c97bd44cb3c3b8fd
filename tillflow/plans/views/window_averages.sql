-- Each buyer's mean amount per two-second window of event time.
SELECT uid, window_start, window_end, count(*) AS purchases, avg(amount) AS average
FROM watermarked_purchases
WHERE uid IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
