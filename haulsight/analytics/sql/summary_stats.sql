-- uses: analytical
SELECT count(*) AS total_trips,
    count(incident_type) AS total_incidents,
    avg(had_incident) * 100 AS incident_rate_pct,
    avg(damage_cost_usd) FILTER (had_incident = 1) AS avg_damage_cost,
    coalesce(sum(damage_cost_usd) FILTER (had_incident = 1), 0) AS total_damage_cost,
    count(incident_type) FILTER (injury_reported) AS injuries
FROM analytical
