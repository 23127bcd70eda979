-- Unified catalogue: typed prices (half away from zero), bad prices kept and flagged, first copy wins.
WITH u AS (
  SELECT *, 'A' AS client_id FROM a_products
  UNION ALL
  SELECT *, 'C' AS client_id FROM c_products
), cleaned AS (
  SELECT CASE WHEN trim(sku, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(sku, (' ' || chr(9))) END AS sku,
         CASE WHEN trim(product_name, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_name, (' ' || chr(9))) END AS product_name,
         CASE WHEN trim(category, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(category, (' ' || chr(9))) END AS category,
         CASE WHEN trim(unit_price, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(unit_price, (' ' || chr(9))) END AS price_text,
         CASE WHEN trim(currency, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(currency, (' ' || chr(9))) END AS currency,
         CASE WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('true', '1', 'yes') THEN true
              WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('false', '0', 'no') THEN false END AS is_active,
         client_id, _loaded_at, _source_file, _file_row
  FROM u
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN try_cast(round(try_cast(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) END AS unit_price
  FROM cleaned
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, sku ORDER BY _loaded_at, _source_file, _file_row) AS rn
  FROM typed
)
SELECT sku, product_name, category, unit_price, currency, is_active,
       coalesce(unit_price > 0, false) AS is_price_valid, client_id, _loaded_at
FROM ranked WHERE rn = 1
