SELECT DISTINCT * REPLACE (if(isnan(damage_cost_usd), NULL, damage_cost_usd) AS damage_cost_usd)
FROM incident_feed
