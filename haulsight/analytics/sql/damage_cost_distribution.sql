-- uses: analytical
SELECT incident_type, severity,
    count(*) AS cost_count,
    min(damage_cost_usd) AS min_cost,
    quantile_cont(damage_cost_usd, 0.25) AS p25,
    quantile_cont(damage_cost_usd, 0.5) AS p50,
    quantile_cont(damage_cost_usd, 0.75) AS p75,
    quantile_cont(damage_cost_usd, 0.95) AS p95,
    max(damage_cost_usd) AS max_cost,
    avg(damage_cost_usd) AS mean_cost
FROM analytical
WHERE had_incident = 1 AND severity IS NOT NULL AND isfinite(damage_cost_usd)
GROUP BY incident_type, severity
