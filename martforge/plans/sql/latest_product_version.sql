-- The most recently delivered raw row per client and trimmed SKU.
WITH u AS (
  SELECT 'A' AS client_id, * FROM a_products
  UNION ALL
  SELECT 'C', * FROM c_products
), cleaned AS (
  SELECT * REPLACE (CASE WHEN trim(sku, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(sku, (' ' || chr(9))) END AS sku)
  FROM u
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, sku
                               ORDER BY _loaded_at DESC, _source_file DESC, _file_row DESC) AS rn
  FROM cleaned
)
SELECT client_id, sku, product_name, category, unit_price, currency, is_active, _source_file, _file_row, _loaded_at
FROM ranked WHERE rn = 1
