-- uses: analytical, factor_ranks
WITH hit AS (FROM analytical WHERE had_incident = 1)
SELECT 'summary' AS section, item, '' AS sub_item, value::DOUBLE AS value
FROM (VALUES
    ('total_trips', (SELECT count(*) FROM analytical)),
    ('total_incidents', (SELECT count(*) FROM hit)),
    ('incident_rate_pct', (SELECT avg(had_incident) * 100 FROM analytical)),
    ('avg_damage_cost', (SELECT avg(damage_cost_usd) FROM hit)),
    ('total_damage_cost', (SELECT coalesce(sum(damage_cost_usd), 0) FROM hit)),
    ('injuries', (SELECT count(*) FROM hit WHERE injury_reported))
) AS totals(item, value)
UNION ALL
SELECT 'correlation', risk_column, '', abs(correlation) FROM factor_ranks
UNION ALL
SELECT 'top_factor', rank::VARCHAR, risk_column, abs(correlation) FROM factor_ranks WHERE rank <= 3
UNION ALL
SELECT 'weather', weather_condition, '', avg(had_incident)
FROM analytical WHERE weather_condition IS NOT NULL GROUP BY weather_condition
UNION ALL
SELECT 'heatmap', time_of_day, road_type, avg(had_incident)
FROM analytical
WHERE time_of_day IN ('Morning', 'Afternoon', 'Evening', 'Night') AND road_type IS NOT NULL
GROUP BY time_of_day, road_type
UNION ALL
SELECT 'severity', severity, '', count(*) FROM hit WHERE severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT 'incident_type', incident_type, '', count(*) FROM hit GROUP BY incident_type
