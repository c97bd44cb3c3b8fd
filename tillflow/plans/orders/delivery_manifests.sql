SELECT CAST(arrived_at AS DATE) AS ship_date, uid, address, count(*) AS item_count,
    list_sort(list(DISTINCT product)) AS products
FROM purchase_addresses
WHERE product IS NOT NULL AND address <> ''
GROUP BY ALL
