SELECT delay_seconds, count(seq) AS dropped, count(DISTINCT uid) AS buyers,
    coalesce(sum(amount), 0) AS dropped_amount
FROM (SELECT unnest([0, 2, 20, 60, 600, 3600, 86400]) AS delay_seconds)
LEFT JOIN watermarked_purchases ON window_end + to_seconds(delay_seconds) <= watermark
GROUP BY delay_seconds
