SELECT window_start,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, line) AS INT) AS place,
    line,
    total
FROM window_line_counts
QUALIFY place <= 3
