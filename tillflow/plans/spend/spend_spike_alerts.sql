SELECT seq, p.uid, amount, if(p.window_no = 0, stored.average, previous.average) AS baseline
FROM numbered_purchases p
LEFT JOIN full_blocks previous ON previous.uid = p.uid AND previous.window_no = p.window_no - 1
LEFT JOIN averages stored ON stored.uid = p.uid
WHERE isfinite(baseline) AND baseline > 0.000001 AND amount - 3 * baseline > 0.000001
