-- uses: stage_orders
-- Order days whose previous order day in the same client is not one day earlier.
WITH d AS (SELECT DISTINCT client_id, CAST(order_date AS DATE) AS order_date FROM stage_orders),
     w AS (SELECT client_id, order_date, lag(order_date) OVER (PARTITION BY client_id ORDER BY order_date) AS previous_date FROM d)
SELECT client_id, order_date, previous_date
FROM w WHERE previous_date IS NOT NULL AND order_date <> previous_date + INTERVAL 1 DAY
