-- uses: stage_payments, stage_orders
-- Order ID counts found among client C payments or staged orders but not both.
WITH a AS (SELECT order_id, count(*) AS n_records FROM stage_payments GROUP BY order_id),
     b AS (SELECT order_id, count(*) AS n_records FROM stage_orders WHERE client_id = 'C' GROUP BY order_id)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
