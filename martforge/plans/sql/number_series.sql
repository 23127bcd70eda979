-- The integers 1 to 1000.
SELECT CAST(generate_series AS BIGINT) AS generated_number FROM generate_series(1, 1000)
