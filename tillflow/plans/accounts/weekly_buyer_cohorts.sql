WITH cohorts AS (
    SELECT id AS uid, CAST(date_trunc('week', min(arrived_at)) AS DATE) AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM user_rows
    GROUP BY id
)
SELECT cohort_week,
    CAST((CAST(date_trunc('week', event_time) AS DATE) - cohort_week) // 7 AS INT) AS week_no,
    cohort_size,
    count(DISTINCT uid) AS buyers,
    coalesce(sum(amount), 0) AS revenue
FROM purchase_rows
JOIN cohorts USING (uid)
WHERE event_time IS NOT NULL
GROUP BY ALL
