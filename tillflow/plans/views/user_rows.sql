-- User records that name an account, with UTC times.
SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at) FROM users WHERE id IS NOT NULL
