SELECT uid, window_no, avg(amount) AS average,
    CAST(count(*) FILTER (
        seq <= (SELECT max(seq) FROM purchase_rows WHERE arrived_at < TIMESTAMP '2024-02-05')
    ) AS INT) AS from_history
FROM numbered_purchases
GROUP BY uid, window_no
HAVING count(*) = 10
