SELECT token, count(*) AS total, count(DISTINCT line_no) AS line_count
FROM course_words
GROUP BY token
