SELECT u.seq AS user_seq, p.seq AS purchase_seq, uid, address, product,
    greatest(u.arrived_at, p.arrived_at) AS created_at
FROM user_rows u
JOIN purchase_rows p ON id = uid
