WITH placed AS (
    SELECT topic, seq,
        (row_number() OVER (PARTITION BY topic ORDER BY seq) - 1)
            // ((count(*) OVER (PARTITION BY topic) + 4) // 5) + 1 AS taken_in
    FROM topic_messages
    WHERE topic IN ('users', 'purchases')
), taken AS (
    SELECT topic, seq, uid, taken_in,
        TRY_CAST(regexp_extract(replace(fields[4], '$', ''),
            '^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$', 1) AS DOUBLE)
            AS amount
    FROM good_messages
    JOIN placed USING (topic, seq)
), pairs AS (
    SELECT greatest(u.taken_in, p.taken_in) AS taken_in
    FROM taken u
    JOIN taken p USING (uid)
    WHERE u.topic = 'users' AND p.topic = 'purchases'
), stored AS (
    SELECT avg(amount) AS average, max(taken_in) AS first_batch,
        lead(max(taken_in), 1, 6) OVER (PARTITION BY uid ORDER BY window_no) - 1 AS last_batch
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY uid ORDER BY seq) - 1) // 10 AS window_no
        FROM taken
        WHERE topic = 'purchases' AND isfinite(amount)
    )
    GROUP BY uid, window_no
    HAVING count(*) = 10
)
SELECT batch_no,
    (SELECT max(seq) FROM placed WHERE topic = 'users' AND taken_in <= batch_no) AS user_offset,
    (SELECT max(seq) FROM placed WHERE topic <> 'users' AND taken_in <= batch_no)
        AS purchase_offset,
    (SELECT count(*) FROM placed WHERE taken_in > batch_no) AS messages_left,
    (SELECT count(*) FROM pairs WHERE taken_in <= batch_no) AS orders,
    count(first_batch) AS stored_buyers, avg(average) AS mean_average
FROM (SELECT DISTINCT taken_in AS batch_no FROM placed)
LEFT JOIN stored ON batch_no BETWEEN first_batch AND last_batch
GROUP BY batch_no
