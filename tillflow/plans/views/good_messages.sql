-- The well-formed user, purchase and order messages.
SELECT * FROM checked_messages WHERE reason IS NULL
