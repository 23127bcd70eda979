-- Every delivered order row, numbered per client and trimmed order ID in delivery order.
WITH u AS (
  SELECT 'A' AS client_id, order_id, _source_file, _file_row, _loaded_at FROM a_orders
  UNION ALL
  SELECT 'C', order_id, _source_file, _file_row, _loaded_at FROM c_orders
), cleaned AS (
  SELECT client_id,
         CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS order_id,
         _source_file, _file_row, _loaded_at
  FROM u
), numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY client_id, order_id
                                    ORDER BY _loaded_at, _source_file, _file_row) AS INTEGER) AS copy_no
  FROM cleaned
)
SELECT client_id, order_id, _source_file, _file_row, _loaded_at, copy_no, copy_no > 1 AS is_duplicate
FROM numbered
