-- Raw payment rows whose payment and order ID pair is delivered more than once.
SELECT payment_id, order_id, count(*) AS n_records
FROM c_payments GROUP BY payment_id, order_id HAVING count(*) > 1
