SELECT u.seq AS user_seq, p.seq AS purchase_seq, uid, u.fields[7] AS address, p.fields[5] AS product
FROM good_messages u
JOIN good_messages p USING (uid)
WHERE u.topic = 'users' AND p.topic = 'purchases'
