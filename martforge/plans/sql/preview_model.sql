-- uses: stage_customers
-- The first ten staged customers in client and customer order.
SELECT CAST(row_number() OVER (ORDER BY client_id, customer_id NULLS LAST) AS INTEGER) AS rank_no, *
FROM stage_customers
ORDER BY client_id, customer_id NULLS LAST
LIMIT 10
