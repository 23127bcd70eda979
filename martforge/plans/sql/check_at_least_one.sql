-- uses: stage_orders
-- Clients whose staged orders never carry a channel.
SELECT client_id, count(channel) AS non_null_count
FROM stage_orders GROUP BY client_id HAVING count(channel) = 0
