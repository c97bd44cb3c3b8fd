-- User, purchase and order messages with their account and time, or the reason why they are bad.
SELECT *,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN len(fields) < field_count THEN 'too_few_fields'
        WHEN uid IS NULL OR topic = 'purchases' AND credit_card IS NULL THEN 'bad_integer'
        WHEN topic <> 'users' AND moment IS NULL THEN 'bad_time'
    END AS reason
FROM (
    SELECT *,
        CASE topic WHEN 'users' THEN 7 WHEN 'purchases' THEN 6 ELSE 4 END AS field_count,
        TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS uid,
        TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS credit_card,
        fields[field_count] AS stamp,
        '-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS month_to_second,
        topic = 'transportOrders' AND regexp_full_match(stamp, '\+\d{5}' || month_to_second || 'Z')
            AS repaired,
        CASE
            WHEN repaired THEN epoch_ms(epoch_ms(TRY_CAST(stamp[2:-2] AS TIMESTAMP)) // 1000)
            WHEN regexp_full_match(stamp, '\d{4}' || month_to_second || '(\.\d{1,9})?Z')
                THEN TRY_CAST(stamp[1:-2] AS TIMESTAMP)
        END AS moment
    FROM message_fields
    WHERE topic IN ('users', 'purchases', 'transportOrders')
)
