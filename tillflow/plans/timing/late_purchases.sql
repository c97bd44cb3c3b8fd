SELECT seq, uid, event_time, window_end, watermark
FROM watermarked_purchases
WHERE window_end <= watermark
