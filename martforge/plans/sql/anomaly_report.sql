-- Per raw feed, records with a duplicate key, bad date, orphan reference, negative amount,
-- bad e-mail or unlisted payment method, each once.
WITH
ac AS (SELECT CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS id,
              CASE WHEN trim(email, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, (' ' || chr(9))) END AS email FROM a_customers),
cc AS (SELECT CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS id,
              CASE WHEN trim(email, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, (' ' || chr(9))) END AS email FROM c_customers),
ao AS (SELECT CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS id,
              CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS customer_id,
              CASE WHEN trim(order_date, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_date, (' ' || chr(9))) END AS order_date FROM a_orders),
co AS (SELECT CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS id,
              CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS customer_id,
              CASE WHEN trim(order_date, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_date, (' ' || chr(9))) END AS order_date FROM c_orders),
ap AS (SELECT CASE WHEN trim(sku, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(sku, (' ' || chr(9))) END AS id,
              CASE WHEN trim(unit_price, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(unit_price, (' ' || chr(9))) END AS price FROM a_products),
cp AS (SELECT CASE WHEN trim(sku, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(sku, (' ' || chr(9))) END AS id,
              CASE WHEN trim(unit_price, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(unit_price, (' ' || chr(9))) END AS price FROM c_products),
pay AS (SELECT CASE WHEN trim(payment_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_id, (' ' || chr(9))) END AS id,
               CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS order_id,
               CASE WHEN trim(payment_method, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_method, (' ' || chr(9))) END AS method,
               CASE WHEN trim(amount, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(amount, (' ' || chr(9))) END AS amount_text,
               CASE WHEN trim(status, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(status, (' ' || chr(9))) END AS status FROM c_payments),
pay_typed AS (SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                             THEN try_cast(round(try_cast(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(14, 2)) END AS amount FROM pay),
prices AS (SELECT 'a_products' AS feed, id, price FROM ap UNION ALL SELECT 'c_products', id, price FROM cp),
found AS (
  SELECT 'a_customers' AS feed, id AS record_id, 'duplicate' AS anomaly FROM ac GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'c_customers', id, 'duplicate' FROM cc GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'a_orders', id, 'duplicate' FROM ao GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'c_orders', id, 'duplicate' FROM co GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'a_products', id, 'duplicate' FROM ap GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'c_products', id, 'duplicate' FROM cp GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'c_payments', id, 'duplicate' FROM pay GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'a_orders', id, 'bad_date' FROM ao
            WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(order_date AS DATE) IS NOT NULL, false)
  UNION ALL SELECT 'c_orders', id, 'bad_date' FROM co
            WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(order_date AS DATE) IS NOT NULL, false)
  UNION ALL SELECT 'a_orders', id, 'orphan' FROM ao
            WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM ac WHERE id IS NOT NULL)
  UNION ALL SELECT 'c_orders', id, 'orphan' FROM co
            WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM cc WHERE id IS NOT NULL)
  UNION ALL SELECT 'c_payments', id, 'orphan' FROM pay
            WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM co WHERE id IS NOT NULL)
  UNION ALL SELECT feed, id, 'negative' FROM prices
            WHERE regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              AND try_cast(round(try_cast(price AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) < 0
  UNION ALL SELECT 'c_payments', id, 'negative' FROM pay_typed
            WHERE amount IS NOT NULL AND status IS NOT NULL
              AND ((amount < 0 AND upper(status) <> 'REFUNDED') OR (amount = 0 AND upper(status) NOT IN ('REFUNDED', 'CANCELLED')))
  UNION ALL SELECT 'a_customers', id, 'bad_email' FROM ac WHERE NOT coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false)
  UNION ALL SELECT 'c_customers', id, 'bad_email' FROM cc WHERE NOT coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false)
  UNION ALL SELECT 'c_payments', id, 'new_method' FROM pay WHERE method IS NULL OR method NOT IN ('BankTransfer', 'CreditCard', 'PayPal')
)
SELECT DISTINCT feed, record_id, anomaly FROM found
