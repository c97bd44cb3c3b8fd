WITH gaps AS (
    SELECT uid, arrived_at, seq, amount,
        arrived_at > lag(arrived_at) OVER buyer + INTERVAL 168 HOURS AS wakes,
        coalesce(lead(arrived_at) OVER buyer, (SELECT max(arrived_at) FROM purchase_rows))
            > arrived_at + INTERVAL 168 HOURS AS goes_idle
    FROM numbered_purchases
    WINDOW buyer AS (PARTITION BY uid ORDER BY arrived_at, seq)
), spells AS (
    SELECT *, count(*) FILTER (wakes) OVER (PARTITION BY uid ORDER BY arrived_at, seq) AS spell
    FROM gaps
), placed AS (
    SELECT *,
        (row_number() OVER (PARTITION BY uid, spell ORDER BY arrived_at, seq) - 1) // 10 AS block
    FROM spells
)
SELECT uid,
    row_number() OVER (PARTITION BY uid ORDER BY spell, block) - 1 AS window_no,
    CAST(count(*) AS INT) AS purchases,
    avg(amount) AS average,
    if(count(*) = 10, 'count', 'idle') AS closed_by
FROM placed
GROUP BY uid, spell, block
HAVING count(*) = 10 OR bool_or(goes_idle)
