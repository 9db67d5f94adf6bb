-- uses: analytical
SELECT weather_condition, avg(had_incident) AS incident_rate, count(*) AS trips,
    sum(had_incident) * 100 > count(*) * 15 AS is_elevated
FROM analytical
WHERE weather_condition IS NOT NULL
GROUP BY weather_condition
