SELECT id AS uid, 'user_only' AS side, count(*) AS records, min(arrived_at) AS first_arrived_at
FROM user_rows
ANTI JOIN purchases ON id = purchases.uid
GROUP BY id
UNION ALL
SELECT uid, 'purchase_only', count(*), min(arrived_at)
FROM purchase_rows
ANTI JOIN users ON id = uid
WHERE uid IS NOT NULL
GROUP BY uid
