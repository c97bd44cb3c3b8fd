SELECT seq, price, amount,
    CASE WHEN price IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable' ELSE 'ok' END
        AS status
FROM purchase_rows
