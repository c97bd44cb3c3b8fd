SELECT seq, uid, credit_card, fields[3] AS invoice_address, fields[4] AS price,
    fields[5] AS product, moment AS event_time
FROM good_messages
WHERE topic = 'purchases'
