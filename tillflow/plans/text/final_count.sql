SELECT line, count(*) AS total FROM name_lines GROUP BY line
