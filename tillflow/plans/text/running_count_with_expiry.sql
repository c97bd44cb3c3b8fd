WITH gaps AS (
    SELECT *,
        epoch_us(arrived_at)
            - epoch_us(lag(arrived_at) OVER (PARTITION BY line ORDER BY arrived_at, seq)) AS gap
    FROM name_lines
), lives AS (
    SELECT *,
        count(*) FILTER (gap > 600000000) OVER (PARTITION BY line ORDER BY arrived_at, seq) AS life
    FROM gaps
)
SELECT seq, line,
    row_number() OVER (PARTITION BY line, life ORDER BY arrived_at, seq) AS running_count
FROM lives
