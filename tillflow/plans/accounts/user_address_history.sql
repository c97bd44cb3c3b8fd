WITH moves AS (
    SELECT *
    FROM user_rows
    WINDOW account AS (PARTITION BY id ORDER BY arrived_at, seq)
    QUALIFY row_number() OVER account = 1 OR address IS DISTINCT FROM lag(address) OVER account
)
SELECT id, row_number() OVER stays AS version, address, arrived_at AS valid_from,
    lead(arrived_at) OVER stays AS valid_to
FROM moves
WINDOW stays AS (PARTITION BY id ORDER BY arrived_at, seq)
