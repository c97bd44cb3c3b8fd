WITH days AS (
    SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS purchases,
        list_sort(list(epoch_us(arrived_at) - epoch_us(event_time))) AS delays
    FROM purchase_rows
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT arrival_date, purchases,
    delays[(50 * purchases + 99) // 100] AS p50_micros,
    delays[(95 * purchases + 99) // 100] AS p95_micros,
    delays[(99 * purchases + 99) // 100] AS p99_micros,
    delays[purchases] AS max_micros
FROM days
