SELECT if(is_purchase, 'purchase', 'user') AS trigger_side, seq AS trigger_seq, uid,
    first_address AS address, first_product AS product, arrived_at AS created_at
FROM account_arrivals
WHERE is_paired
