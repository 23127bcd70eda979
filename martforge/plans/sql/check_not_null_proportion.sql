-- uses: stage_orders
-- Clients whose share of staged orders with a channel is outside [0.95, 1].
SELECT client_id, count(channel) / count(*) AS non_null_share
FROM stage_orders GROUP BY client_id
HAVING count(channel) / count(*) < 0.95 OR count(channel) / count(*) > 1
