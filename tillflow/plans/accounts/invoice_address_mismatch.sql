WITH addresses AS (
    SELECT uid, is_user,
        translate(regexp_replace(written, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (
        SELECT id AS uid, address AS written, true AS is_user FROM users
        UNION ALL
        SELECT uid, invoice_address, false FROM purchases
    )
    WHERE uid IS NOT NULL AND address <> ''
), known AS (
    SELECT DISTINCT uid, address FROM addresses WHERE is_user
)
SELECT billed.uid, count(*) AS purchases,
    count(*) FILTER (known.uid IS NULL) AS mismatches,
    count(DISTINCT billed.address) FILTER (known.uid IS NULL) AS other_addresses
FROM addresses billed
LEFT JOIN known ON known.uid = billed.uid AND known.address = billed.address
WHERE NOT is_user AND billed.uid IN (SELECT uid FROM known)
GROUP BY billed.uid
HAVING mismatches > 0
