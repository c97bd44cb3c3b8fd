SELECT bucket AS window_start, product, count(*) AS total
FROM (SELECT *, time_bucket(INTERVAL 20 SECONDS, event_time) AS bucket FROM watermarked_purchases)
WHERE product IS NOT NULL AND (watermark IS NULL OR bucket + INTERVAL 20 SECONDS > watermark)
GROUP BY ALL
