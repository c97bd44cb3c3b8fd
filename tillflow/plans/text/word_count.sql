SELECT line, total AS running_count, line || total AS output_line FROM line_counts
