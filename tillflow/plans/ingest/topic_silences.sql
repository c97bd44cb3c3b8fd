SELECT topic, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS end_date, count(*) AS silences,
    CAST(sum(quiet_micros) AS BIGINT) AS total_micros, max(quiet_micros) AS longest_micros
FROM (
    SELECT topic, arrived_at,
        epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (
            PARTITION BY topic ORDER BY arrived_at
        ) AS quiet_micros
    FROM topic_messages
)
WHERE quiet_micros > 10000000
GROUP BY topic, end_date
