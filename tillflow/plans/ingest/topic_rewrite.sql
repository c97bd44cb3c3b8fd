SELECT 'processed:' || text AS message
FROM message_fields
WHERE topic = 'test' AND payload IS NOT NULL
