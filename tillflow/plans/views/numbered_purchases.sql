-- Purchases with a buyer and an amount, with their place in the buyer's sequence.
SELECT *,
    row_number() OVER buyer AS purchase_no,
    (row_number() OVER buyer - 1) // 10 AS window_no,
    sum(amount) OVER buyer AS total
FROM purchase_rows
WHERE uid IS NOT NULL AND amount IS NOT NULL
WINDOW buyer AS (PARTITION BY uid ORDER BY seq)
