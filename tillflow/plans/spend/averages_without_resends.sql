WITH marked AS (
    SELECT uid, seq, amount,
        seq > min(seq) OVER (
            PARTITION BY uid, credit_card, invoice_address, price, product, event_time
        ) AS is_resend
    FROM numbered_purchases
), clean_blocks AS (
    SELECT uid, window_no, avg(amount) AS average
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY seq) - 1) // 10 AS window_no
        FROM marked
        WHERE NOT is_resend
    )
    GROUP BY uid, window_no
    HAVING count(*) = 10
)
SELECT uid, resends, raw_average, clean_average
FROM (SELECT uid, count(*) AS resends FROM marked WHERE is_resend GROUP BY uid)
JOIN (SELECT uid, arg_max(average, window_no) AS raw_average FROM full_blocks GROUP BY uid)
    USING (uid)
LEFT JOIN (SELECT uid, arg_max(average, window_no) AS clean_average FROM clean_blocks GROUP BY uid)
    USING (uid)
