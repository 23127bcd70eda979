-- uses: stage_products, latest_product_version
-- Staged first-delivered products against the cleaned last-delivered versions.
WITH a AS (SELECT client_id, sku, product_name, unit_price FROM stage_products),
     l AS (
       SELECT client_id, sku,
              CASE WHEN trim(product_name, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_name, (' ' || chr(9))) END AS product_name,
              CASE WHEN trim(unit_price, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(unit_price, (' ' || chr(9))) END AS price_text
       FROM latest_product_version),
     b AS (
       SELECT client_id, sku, product_name,
              CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN try_cast(round(try_cast(price_text AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) END AS unit_price
       FROM l)
SELECT 'a_minus_b' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
