-- uses: stage_orders
-- Days from order date to load day per client.
SELECT client_id, CAST(CAST(_loaded_at AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS n_orders
FROM stage_orders GROUP BY ALL
