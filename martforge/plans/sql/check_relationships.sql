-- uses: stage_payments, stage_orders
-- Staged payments whose order is not among client C's staged orders.
SELECT p.payment_id, p.order_id
FROM stage_payments p
WHERE p.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_orders o WHERE o.client_id = 'C' AND o.order_id = p.order_id)
