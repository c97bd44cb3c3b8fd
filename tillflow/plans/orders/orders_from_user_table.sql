SELECT p.seq AS purchase_seq, uid, address, product
FROM purchases p
JOIN latest_users ON id = uid
