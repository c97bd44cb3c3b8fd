-- Purchases with an event time, their two-second window and the greatest time before them.
SELECT *,
    time_bucket(INTERVAL 2 SECONDS, event_time) AS window_start,
    window_start + INTERVAL 2 SECONDS AS window_end,
    max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS watermark
FROM purchase_rows
WHERE event_time IS NOT NULL
