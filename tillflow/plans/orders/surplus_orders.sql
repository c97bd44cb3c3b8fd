SELECT uid,
    count(*) FILTER (is_first_record AND is_first_delivery) AS purchases,
    count(*) AS orders,
    count(*) FILTER (is_first_record AND NOT is_first_delivery) AS from_resends,
    count(*) FILTER (NOT is_first_record) AS from_user_records
FROM (SELECT id, seq = min(seq) OVER (PARTITION BY id) AS is_first_record FROM user_rows)
JOIN (
    SELECT uid, seq IN (SELECT seq FROM distinct_purchases) AS is_first_delivery FROM purchase_rows
) ON id = uid
GROUP BY uid
HAVING NOT bool_and(is_first_record AND is_first_delivery)
