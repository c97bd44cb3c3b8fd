-- The lines of both CSV deliveries with their fields, and whether they load.
SELECT *,
    CASE
        WHEN NOT is_sound THEN 'bad_quoting'
        WHEN len(fields) <> CASE source WHEN 'user_csv' THEN 7 ELSE 6 END THEN 'field_count'
        WHEN uid IS NULL OR source = 'purchase_csv' AND credit_card IS NULL THEN 'bad_integer'
        WHEN source = 'purchase_csv' AND event_time IS NULL THEN 'bad_time'
        WHEN contains(array_to_string(fields, ''), ',') THEN 'comma_in_value'
        ELSE 'loadable'
    END AS outcome
FROM (
    SELECT *,
        TRY_CAST(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS uid,
        TRY_CAST(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS credit_card,
        CASE
            WHEN regexp_full_match(fields[6], '\d{1,10}')
                THEN epoch_ms(CAST(fields[6] AS BIGINT) * 1000)
            WHEN regexp_full_match(fields[6],
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z')
                THEN TRY_CAST(fields[6][1:-2] AS TIMESTAMP)
        END AS event_time
    FROM (
        SELECT *,
            regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS is_sound,
            list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            ) AS fields
        FROM (
            SELECT 'user_csv' AS source, * FROM user_csv
            UNION ALL
            SELECT 'purchase_csv', * FROM purchase_csv
        )
    )
)
