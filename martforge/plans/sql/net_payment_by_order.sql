-- Settled payments against refunds per order of the staged client C payments.
WITH cleaned AS (
  SELECT CASE WHEN trim(payment_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_id, (' ' || chr(9))) END AS payment_id,
         CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS order_id,
         CASE WHEN trim(amount, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(amount, (' ' || chr(9))) END AS amount_text,
         CASE WHEN trim(status, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(status, (' ' || chr(9))) END AS status,
         _loaded_at, _source_file, _file_row
  FROM c_payments
), staged AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN try_cast(round(try_cast(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(14, 2)) END AS amount,
         row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at, _source_file, _file_row) AS rn
  FROM cleaned
), agg AS (
  SELECT order_id,
         CAST(sum(CASE WHEN upper(status) = 'SETTLED' THEN amount END) AS DECIMAL(38, 2)) AS settled_amount,
         CAST(sum(CASE WHEN upper(status) = 'REFUNDED' THEN abs(amount) END) AS DECIMAL(38, 2)) AS refunded_amount
  FROM staged WHERE rn = 1 AND order_id IS NOT NULL
  GROUP BY order_id
)
SELECT order_id, settled_amount, refunded_amount,
       CAST(coalesce(settled_amount, 0) + coalesce(refunded_amount, 0) AS DECIMAL(38, 2)) AS gross_amount,
       CAST(coalesce(settled_amount, 0) - coalesce(refunded_amount, 0) AS DECIMAL(38, 2)) AS net_amount
FROM agg
