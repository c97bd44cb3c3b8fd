SELECT seq, uid, credit_card,
    array_to_string(fields[3:price_at - 1], ',') AS invoice_address,
    fields[price_at] AS price,
    array_to_string(fields[price_at + 1:-2], ',') AS product,
    TRY_CAST(fields[-1][1:-2] AS TIMESTAMP) AS event_time
FROM (
    SELECT *, list_position(list_transform(fields, lambda field: '$' IN field), true) AS price_at
    FROM checked_messages
    WHERE topic = 'purchases' AND reason = 'bad_time' AND len(string_split(text, '$')) = 2
)
WHERE price_at BETWEEN 4 AND len(fields) - 2
    AND regexp_full_match(price,
        '[\x00-\x20]*[+-]?\$[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)[\x00-\x20]*')
    AND NOT (regexp_matches(price, '^[^.]*\d$') AND regexp_matches(product, '^\d'))
    AND regexp_full_match(fields[-1], '\d{4}' || month_to_second || '(\.\d{1,9})?Z')
    AND event_time IS NOT NULL
