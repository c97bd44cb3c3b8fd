-- The first delivery of every purchase.
SELECT *
FROM purchase_rows
QUALIFY seq = min(seq) OVER (
    PARTITION BY uid, credit_card, invoice_address, price, product, event_time
)
