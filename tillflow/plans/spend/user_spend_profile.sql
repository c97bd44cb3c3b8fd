WITH marked AS (
    SELECT *, count(*) OVER (PARTITION BY uid, window_no) < 10 AS is_pending FROM numbered_purchases
)
SELECT id AS uid, email, address,
    count(amount) AS purchases,
    coalesce(sum(amount), 0) AS total,
    max(event_time) AS last_time,
    CAST(count(amount) % 10 AS INT) AS pending,
    coalesce(sum(amount) FILTER (is_pending), 0) AS pending_total
FROM latest_users
LEFT JOIN marked ON id = marked.uid
GROUP BY id, email, address
