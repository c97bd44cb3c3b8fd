-- Each account's record with the greatest seq.
SELECT * FROM user_rows QUALIFY seq = max(seq) OVER (PARTITION BY id)
