-- Purchases with UTC times, and the amount of each price.
SELECT * EXCLUDE (bare, number), CASE WHEN isfinite(number) THEN number END AS amount
FROM (
    SELECT * REPLACE (
            arrived_at AT TIME ZONE 'UTC' AS arrived_at,
            event_time AT TIME ZONE 'UTC' AS event_time
        ),
        regexp_replace(replace(price, '$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(bare AS DOUBLE) END AS number
    FROM purchases
)
