WITH latest AS (SELECT uid, arg_max(average, window_no) AS average FROM full_blocks GROUP BY uid)
SELECT uid,
    coalesce(latest.average, averages.average) AS average,
    CASE
        WHEN averages.uid IS NULL THEN 'inserted'
        WHEN latest.uid IS NULL THEN 'kept'
        ELSE 'updated'
    END AS action
FROM latest
FULL JOIN averages USING (uid)
