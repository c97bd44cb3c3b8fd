SELECT * EXCLUDE (amount) FROM distinct_purchases
