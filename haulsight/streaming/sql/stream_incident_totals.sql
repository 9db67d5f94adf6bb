-- uses: latest_incidents
SELECT severity,
    count(*) AS incident_count,
    count(*) FILTER (injury_reported) AS injuries,
    coalesce(sum(damage_cost_usd) FILTER (isfinite(damage_cost_usd)), 0) AS damage_cost
FROM latest_incidents
WHERE withdrawn IS NOT TRUE AND incident_type IS NOT NULL AND severity IS NOT NULL
GROUP BY severity
