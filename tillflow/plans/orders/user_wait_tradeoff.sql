SELECT patience_seconds,
    count(seq) FILTER (ships) AS waited,
    count(seq) FILTER (ships IS NOT TRUE) AS expired,
    coalesce(sum(amount) FILTER (ships IS NOT TRUE), 0) AS expired_amount
FROM (
    SELECT *, user_at <= arrived_at + to_seconds(patience_seconds) AS ships
    FROM (SELECT unnest([0, 60, 600, 3600, 21600, 86400, 604800]) AS patience_seconds)
    LEFT JOIN (
        SELECT seq, arrived_at, amount, user_at
        FROM purchase_rows
        LEFT JOIN (SELECT id, min(arrived_at) AS user_at FROM user_rows GROUP BY id) ON id = uid
        WHERE uid IS NOT NULL AND (user_at IS NULL OR user_at > arrived_at)
    ) ON true
)
GROUP BY patience_seconds
