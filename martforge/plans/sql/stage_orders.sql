-- Unified orders: first delivered copy per client and order, then only valid dates with a customer.
WITH u AS (
  SELECT CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS order_id,
         CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS customer_id,
         CASE WHEN trim(order_date, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_date, (' ' || chr(9))) END AS order_date,
         CASE WHEN trim(order_status, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_status, (' ' || chr(9))) END AS order_status,
         regexp_replace(CASE WHEN trim(channel, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(channel, (' ' || chr(9))) END,
                        '\s{2,}.*$', '', 's') AS channel,
         'A' AS client_id, _loaded_at, _source_file, _file_row
  FROM a_orders
  UNION ALL
  SELECT CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END,
         CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END,
         CASE WHEN trim(order_date, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_date, (' ' || chr(9))) END,
         CASE WHEN trim(order_status, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_status, (' ' || chr(9))) END,
         CAST(NULL AS VARCHAR), 'C', _loaded_at, _source_file, _file_row
  FROM c_orders
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, order_id ORDER BY _loaded_at, _source_file, _file_row) AS rn
  FROM u
)
SELECT order_id, customer_id, order_date, order_status, channel,
       false AS has_missing_date, false AS has_invalid_ref, false AS is_duplicate, client_id, _loaded_at
FROM ranked
WHERE rn = 1
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(order_date AS DATE) IS NOT NULL
  AND customer_id IS NOT NULL
