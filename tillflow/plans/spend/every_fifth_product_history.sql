WITH bought AS (
    SELECT uid, product, seq,
        row_number() OVER (PARTITION BY uid, product ORDER BY seq) AS times
    FROM purchases
    WHERE uid IS NOT NULL AND product IS NOT NULL
), first_to_reach AS (
    SELECT uid, times AS top_count, arg_min(product, seq) AS top_product FROM bought GROUP BY ALL
), summaries AS (
    SELECT uid, seq,
        count(*) OVER buyer AS history_size,
        count(*) FILTER (times = 1) OVER buyer AS distinct_products,
        max(times) OVER buyer AS top_count
    FROM bought
    WINDOW buyer AS (PARTITION BY uid ORDER BY seq)
)
SELECT uid, history_size, seq, distinct_products, top_product, top_count
FROM summaries
JOIN first_to_reach USING (uid, top_count)
WHERE history_size % 5 = 0
