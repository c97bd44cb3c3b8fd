SELECT topic,
    date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour_start,
    count(*) AS messages,
    count(*) - count(payload) AS null_payloads,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM topic_messages
GROUP BY ALL
