SELECT regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
FROM (
    SELECT unnest(string_split(rtrim(line, ','), ',')) AS piece
    FROM course_lines
    WHERE NOT regexp_full_match(line, ',+')
)
