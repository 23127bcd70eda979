-- uses: stage_payments
-- Forbidden payment statuses that occur among staged payments.
SELECT DISTINCT status FROM stage_payments WHERE status IN ('FAILED', 'CANCELLED')
