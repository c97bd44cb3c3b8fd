SELECT u.seq AS user_seq, p.seq AS purchase_seq, uid, address, product,
    epoch_us(p.arrived_at) - epoch_us(u.arrived_at) AS gap_micros
FROM user_rows u
JOIN purchase_rows p ON id = uid
WHERE p.arrived_at BETWEEN u.arrived_at AND u.arrived_at + INTERVAL 24 HOURS
