-- Unified customers: trimmed fields with NULL tokens nulled, first delivered copy per client and ID.
WITH a AS (
  SELECT CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS customer_id,
         CASE WHEN trim(first_name, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(first_name, (' ' || chr(9))) END AS first_name,
         CASE WHEN trim(last_name, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(last_name, (' ' || chr(9))) END AS last_name,
         CASE WHEN trim(email, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, (' ' || chr(9))) END AS email,
         coalesce(CASE WHEN trim(loyalty_tier, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(loyalty_tier, (' ' || chr(9))) END, 'UNKNOWN') AS loyalty_tier,
         CASE WHEN trim(signup_source, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(signup_source, (' ' || chr(9))) END AS signup_source,
         CASE WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('true', '1', 'yes') THEN true
              WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('false', '0', 'no') THEN false END AS is_active,
         'A' AS client_id, _loaded_at, _source_file, _file_row
  FROM a_customers
), c0 AS (
  SELECT CASE WHEN trim(customer_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, (' ' || chr(9))) END AS customer_id,
         CASE WHEN trim(customer_name, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_name, (' ' || chr(9))) END AS customer_name,
         CASE WHEN trim(email, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, (' ' || chr(9))) END AS email,
         CASE WHEN trim(segment, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(segment, (' ' || chr(9))) END AS segment,
         is_active, _loaded_at, _source_file, _file_row
  FROM c_customers
), c AS (
  SELECT customer_id,
         nullif(split_part(customer_name, ' ', 1), '') AS first_name,
         nullif(split_part(customer_name, ' ', 2), '') AS last_name,
         email,
         CASE upper(segment) WHEN 'VIP' THEN 'PLATINUM' WHEN 'REGULAR' THEN 'SILVER' WHEN 'NEW' THEN 'BRONZE'
              ELSE 'UNKNOWN' END AS loyalty_tier,
         CAST(NULL AS VARCHAR) AS signup_source,
         CASE WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('true', '1', 'yes') THEN true
              WHEN lower(trim(is_active, (' ' || chr(9)))) IN ('false', '0', 'no') THEN false END AS is_active,
         'C' AS client_id, _loaded_at, _source_file, _file_row
  FROM c0
), u AS (SELECT * FROM a UNION ALL SELECT * FROM c),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, customer_id ORDER BY _loaded_at, _source_file, _file_row) AS rn
  FROM u
)
SELECT customer_id, first_name, last_name, email, loyalty_tier, signup_source, is_active,
       coalesce(regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), false) AS is_email_valid,
       client_id, _loaded_at
FROM ranked WHERE rn = 1
