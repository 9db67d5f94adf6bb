-- uses: analytical
SELECT driver_id, count(*) AS row_count, count(incident_type) AS observed,
    sum(expectation) AS expected, observed / nullif(expected, 0) AS ratio
FROM (
    SELECT driver_id, incident_type,
        avg(had_incident) OVER (PARTITION BY weather_condition, road_type, time_of_day)
            AS expectation
    FROM analytical
)
WHERE driver_id IS NOT NULL
GROUP BY driver_id
