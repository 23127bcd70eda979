-- One row per day from 2025-10-01 up to, not including, 2026-01-15.
SELECT CAST(d AS DATE) AS date_day
FROM generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-14', INTERVAL 1 DAY) AS t(d)
