WITH priced AS (
    SELECT uid, seq,
        TRY_CAST(regexp_extract(replace(fields[4], '$', ''),
            '^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$', 1) AS DOUBLE)
            AS amount
    FROM good_messages
    WHERE topic = 'purchases'
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY seq) - 1) // 10 AS window_no
    FROM priced
    WHERE isfinite(amount)
), latest AS (
    SELECT uid, avg(amount) AS average
    FROM numbered
    GROUP BY uid, window_no
    HAVING count(*) = 10
    QUALIFY window_no = max(window_no) OVER (PARTITION BY uid)
)
SELECT uid, coalesce(latest.average, averages.average) AS average
FROM latest
FULL JOIN averages USING (uid)
