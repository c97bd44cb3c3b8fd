-- Each buyer's complete blocks of ten purchases.
SELECT uid, window_no, max(seq) AS last_seq, avg(amount) AS average
FROM numbered_purchases
GROUP BY uid, window_no
HAVING count(*) = 10
