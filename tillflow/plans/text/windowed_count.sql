SELECT window_start, window_start + INTERVAL 20 SECONDS AS window_end, line, total,
    line || total AS output_line
FROM window_line_counts
