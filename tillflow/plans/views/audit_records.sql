-- The records among the distinct lines of the old audit logs.
SELECT worker, logged_at, uid, product
FROM (
    SELECT worker,
        regexp_extract(line,
            '"logTimestamp": "([^"]*)", .*?"uid": (-?[0-9]+), "product": (.*), \}$',
            ['stamp', 'uid', 'product']) AS found,
        found['stamp'] AS stamp,
        TRY_CAST(found['uid'] AS BIGINT) AS uid,
        found['product'] AS product,
        '-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS month_to_second,
        CASE
            WHEN regexp_full_match(stamp, '\+\d{5}' || month_to_second || 'Z')
                THEN epoch_ms(epoch_ms(TRY_CAST(stamp[2:-2] AS TIMESTAMP)) // 1000)
            WHEN regexp_full_match(stamp, '\d{4}' || month_to_second || '(\.\d{1,9})?Z')
                THEN TRY_CAST(stamp[1:-2] AS TIMESTAMP)
        END AS logged_at
    FROM (SELECT DISTINCT worker, line FROM audit_lines)
)
WHERE logged_at IS NOT NULL AND uid IS NOT NULL
