-- Each line of the name feed with its count so far.
SELECT line, row_number() OVER (PARTITION BY line ORDER BY seq) AS total FROM name_lines
