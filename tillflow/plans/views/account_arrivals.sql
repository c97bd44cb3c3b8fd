-- Both feeds, with the account's first address and product, and whether both have arrived yet.
SELECT *,
    count(*) FILTER (is_purchase) OVER account > 0
        AND count(*) FILTER (NOT is_purchase) OVER account > 0 AS is_paired,
    first_value(address) OVER (PARTITION BY uid ORDER BY is_purchase, arrived_at, seq)
        AS first_address,
    first_value(product) OVER (PARTITION BY uid ORDER BY is_purchase DESC, arrived_at, seq)
        AS first_product
FROM (
    SELECT false AS is_purchase, seq, arrived_at, id AS uid, address, NULL AS product FROM user_rows
    UNION ALL
    SELECT true, seq, arrived_at, uid, NULL, product FROM purchase_rows WHERE uid IS NOT NULL
)
WINDOW account AS (PARTITION BY uid ORDER BY arrived_at, is_purchase, seq)
