SELECT uid,
    count(*) FILTER (is_purchase) * count(*) FILTER (NOT is_purchase) AS intended_orders,
    count(*) FILTER (is_paired) AS emitted_orders,
    first_product AS shipped_product,
    count(*) FILTER (is_purchase AND product IS DISTINCT FROM first_product) AS missed_purchases
FROM account_arrivals
GROUP BY uid, first_product
HAVING intended_orders > 0
