-- The count of each line per 20 seconds of arrival time.
SELECT time_bucket(INTERVAL 20 SECONDS, arrived_at AT TIME ZONE 'UTC') AS window_start,
    line,
    count(*) AS total
FROM name_lines
GROUP BY ALL
