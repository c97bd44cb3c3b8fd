WITH gaps AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY uid ORDER BY event_time)
            + INTERVAL 30 MINUTES AS is_apart
    FROM purchase_rows
    WHERE uid IS NOT NULL AND event_time IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY uid ORDER BY event_time) AS visit
    FROM gaps
)
SELECT uid, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS purchases,
    sum(amount) AS total
FROM visits
GROUP BY uid, visit
