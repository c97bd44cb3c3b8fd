WITH first_users AS (
    SELECT * FROM user_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, seq) = 1
), outcomes AS (
    SELECT p.*, u.address AS first_address, epoch_us(u.arrived_at) - epoch_us(p.arrived_at) AS wait,
        CASE
            WHEN user_seq IS NOT NULL THEN 'immediate'
            WHEN wait <= 3600000000 THEN 'waited'
            ELSE 'expired'
        END AS status
    FROM purchase_addresses p
    LEFT JOIN first_users u ON id = uid
)
SELECT seq AS purchase_seq, uid, product,
    CASE status WHEN 'immediate' THEN address WHEN 'waited' THEN first_address END AS address,
    status,
    CASE status WHEN 'immediate' THEN 0 WHEN 'waited' THEN wait END AS wait_micros
FROM outcomes
