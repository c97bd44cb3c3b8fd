SELECT greatest(u.arrived_at, p.arrived_at) AS log_timestamp,
    ' demo ' AS environment,
    ' demo ' AS application_name,
    ' demo domain key' AS domain_key,
    ' demo transaction id' AS transaction_id,
    ' id ' AS country,
    2 AS company,
    ' demo' AS branch,
    CAST(year(log_timestamp) AS INT) AS year,
    CAST(month(log_timestamp) AS INT) AS month,
    CAST(day(log_timestamp) AS INT) AS day,
    uid,
    product
FROM user_rows u
JOIN purchase_rows p ON id = uid
