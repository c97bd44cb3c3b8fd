SELECT seq, uid, avg(amount) OVER (PARTITION BY uid ORDER BY seq ROWS 9 PRECEDING) AS average
FROM numbered_purchases
QUALIFY purchase_no >= 10
