SELECT window_start, seq, uid, credit_card, invoice_address, price, product, event_time
FROM watermarked_purchases
WHERE uid IS NOT NULL AND (watermark IS NULL OR window_end > watermark)
