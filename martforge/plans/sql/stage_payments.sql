-- Client C payments: signed amounts, refund-aware suspicious-amount flag, first copy per payment.
WITH cleaned AS (
  SELECT CASE WHEN trim(payment_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_id, (' ' || chr(9))) END AS payment_id,
         CASE WHEN trim(order_id, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, (' ' || chr(9))) END AS order_id,
         CASE WHEN trim(payment_method, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_method, (' ' || chr(9))) END AS payment_method,
         CASE WHEN trim(amount, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(amount, (' ' || chr(9))) END AS amount_text,
         CASE WHEN trim(currency, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(currency, (' ' || chr(9))) END AS currency,
         CASE WHEN trim(status, (' ' || chr(9))) IN ('', 'NULL', 'null') THEN NULL ELSE trim(status, (' ' || chr(9))) END AS status,
         _loaded_at, _source_file, _file_row
  FROM c_payments
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN try_cast(round(try_cast(amount_text AS DECIMAL(38, 10)), 2) AS DECIMAL(14, 2)) END AS amount
  FROM cleaned
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at, _source_file, _file_row) AS rn
  FROM typed
)
SELECT payment_id, order_id, payment_method, amount, currency, status,
       CASE WHEN amount IS NULL OR status IS NULL THEN false
            WHEN amount < 0 AND upper(status) <> 'REFUNDED' THEN true
            WHEN amount = 0 AND upper(status) NOT IN ('REFUNDED', 'CANCELLED') THEN true
            ELSE false END AS has_negative_amt,
       'C' AS client_id, _loaded_at
FROM ranked WHERE rn = 1
