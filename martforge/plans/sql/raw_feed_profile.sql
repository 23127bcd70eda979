-- Rows, NULLs, blanks and distinct trimmed values per business column of the CSV feeds.
WITH long AS (
  SELECT 'a_customers' AS table_name, column_name, value FROM a_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, first_name, last_name, email, loyalty_tier, signup_source, is_active))
  UNION ALL SELECT 'a_orders' AS table_name, column_name, value FROM a_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_date, order_status, channel))
  UNION ALL SELECT 'a_products' AS table_name, column_name, value FROM a_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (sku, product_name, category, unit_price, currency, is_active))
  UNION ALL SELECT 'c_customers' AS table_name, column_name, value FROM c_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (customer_id, customer_name, email, segment, is_active))
  UNION ALL SELECT 'c_orders' AS table_name, column_name, value FROM c_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_date, order_status))
  UNION ALL SELECT 'c_products' AS table_name, column_name, value FROM c_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (sku, product_name, category, unit_price, currency, is_active))
  UNION ALL SELECT 'c_payments' AS table_name, column_name, value FROM c_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (payment_id, order_id, payment_method, amount, currency, status))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ' || chr(9)) IN ('', 'NULL', 'null')) AS blank_count,
       count(DISTINCT CASE WHEN value IS NOT NULL AND trim(value, ' ' || chr(9)) NOT IN ('', 'NULL', 'null')
                           THEN trim(value, ' ' || chr(9)) END) AS distinct_count
FROM long GROUP BY table_name, column_name
