-- Every occurrence of a token that is longer than three UTF-16 units and not a number.
SELECT line_no, token
FROM (
    SELECT line_no, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
    FROM (
        SELECT line_no, unnest(string_split(line, ',')) AS piece
        FROM (SELECT line, row_number() OVER () AS line_no FROM course_lines)
    )
)
WHERE length(regexp_replace(token, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 3
    AND NOT regexp_full_match(token,
        '[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        || '|0[xX]([[:xdigit:]]+\.?[[:xdigit:]]*|\.[[:xdigit:]]+)[pP][+-]?\d+)[fFdD]?)')
