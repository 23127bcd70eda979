-- uses: stage_payments
-- Payment methods sent, most frequent first.
WITH c AS (SELECT payment_method, count(*) AS n_records FROM stage_payments GROUP BY payment_method)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, payment_method NULLS LAST) AS INTEGER) AS rank_no,
       payment_method, n_records
FROM c
