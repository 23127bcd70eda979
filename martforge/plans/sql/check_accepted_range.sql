-- uses: stage_products
-- Staged products priced outside [0, 1000].
SELECT client_id, sku, unit_price FROM stage_products WHERE unit_price < 0 OR unit_price > 1000
