SELECT worker, logged_at::DATE AS log_date, count(*) AS records, count(delay) AS traced,
    avg(delay) AS mean_micros, max(delay) AS max_micros
FROM (
    SELECT worker, logged_at, (
        SELECT epoch_us(o.arrived_at)
        FROM good_messages o
        WHERE o.topic = 'transportOrders' AND o.uid = a.uid AND o.fields[3] = a.product
            AND epoch_us(o.moment) - epoch_us(a.logged_at) BETWEEN 0 AND 1000000
        ORDER BY o.moment, o.arrived_at
        LIMIT 1
    ) - epoch_us(logged_at) AS delay
    FROM audit_records a
)
GROUP BY ALL
