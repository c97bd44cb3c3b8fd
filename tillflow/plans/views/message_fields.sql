-- Messages with their text and fields. A payload that is not UTF-8 is cut into characters and the
-- longest beginnings of characters, and each piece that can't be decoded becomes U+FFFD.
SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
    coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}'
            || '|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS text,
    string_split(rtrim(text, ','), ',') AS fields
FROM topic_messages
