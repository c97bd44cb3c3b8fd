SELECT seq, uid, fields[2] AS address, fields[3] AS product, moment AS created_at, repaired
FROM good_messages
WHERE topic = 'transportOrders'
