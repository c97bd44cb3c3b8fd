SELECT topic AS trigger_topic,
    seq AS trigger_seq,
    uid,
    first_value(fields[7]) OVER (PARTITION BY uid ORDER BY topic <> 'users', arrived_at, seq)
        AS address,
    first_value(fields[5]) OVER (PARTITION BY uid ORDER BY topic = 'users', arrived_at, seq)
        AS product
FROM good_messages
WHERE topic IN ('users', 'purchases')
QUALIFY count(DISTINCT topic) OVER (PARTITION BY uid ORDER BY arrived_at, topic <> 'users', seq) = 2
