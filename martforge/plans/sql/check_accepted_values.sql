-- uses: stage_customers
-- Staged loyalty tiers outside the canonical list.
SELECT loyalty_tier, count(*) AS n_records
FROM stage_customers
WHERE loyalty_tier IS NOT NULL AND loyalty_tier NOT IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE', 'UNKNOWN')
GROUP BY loyalty_tier
