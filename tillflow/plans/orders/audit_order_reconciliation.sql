WITH sent AS (
    SELECT uid, fields[3] AS product, count(DISTINCT moment) AS times
    FROM good_messages
    WHERE topic = 'transportOrders'
    GROUP BY ALL
), logged AS (
    SELECT uid, product, count(DISTINCT logged_at) AS times FROM audit_records GROUP BY ALL
)
SELECT uid, product, coalesce(sent.times, 0) AS published, coalesce(logged.times, 0) AS audited
FROM sent
FULL JOIN logged USING (uid, product)
WHERE published <> audited
