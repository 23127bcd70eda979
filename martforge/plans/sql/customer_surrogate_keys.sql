-- uses: stage_customers
-- A stable hashed key per staged customer from client and customer ID.
SELECT client_id, customer_id,
       md5(client_id || '-' || coalesce(customer_id, '<null>')) AS customer_sk
FROM stage_customers
