SELECT seq,
    concat_ws(',', uid, coalesce(CAST(credit_card AS VARCHAR), 'null'),
        coalesce(invoice_address, 'null'), coalesce(price, 'null'), coalesce(product, 'null'),
        regexp_replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000000|000)Z$', 'Z')
    ) AS message
FROM purchase_rows
WHERE uid IS NOT NULL
    AND event_time IS NOT NULL
    AND NOT contains(concat(invoice_address, price, product), ',')
