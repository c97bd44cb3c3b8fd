SELECT source, file_name, outcome, count(*) AS line_count, min(seq) AS first_seq
FROM checked_csv_lines
GROUP BY ALL
