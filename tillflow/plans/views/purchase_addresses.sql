-- Purchases that name an account, with the last user record that had arrived by then.
SELECT p.*, u.seq AS user_seq, u.address
FROM purchase_rows p
ASOF LEFT JOIN (
    SELECT * FROM user_rows QUALIFY seq = max(seq) OVER (PARTITION BY id, arrived_at)
) u ON p.uid = u.id AND p.arrived_at >= u.arrived_at
WHERE p.uid IS NOT NULL
