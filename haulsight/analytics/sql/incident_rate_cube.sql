-- uses: analytical
SELECT
    concat_ws(',',
        CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type' END,
        CASE WHEN grouping(weather_condition) = 0 THEN 'weather_condition' END,
        CASE WHEN grouping(time_of_day) = 0 THEN 'time_of_day' END
    ) AS grouped_by,
    region, vehicle_type, weather_condition, time_of_day,
    count(*) AS row_count,
    count(incident_type) AS incident_rows,
    avg(had_incident) AS incident_rate,
    coalesce(sum(damage_cost_usd) FILTER (had_incident = 1), 0) AS damage_cost,
    count(DISTINCT driver_id) AS driver_count
FROM analytical
GROUP BY CUBE (region, vehicle_type, weather_condition, time_of_day)
HAVING count(*) > 0
    AND (grouping(region) = 1 OR region IS NOT NULL)
    AND (grouping(vehicle_type) = 1 OR vehicle_type IS NOT NULL)
    AND (grouping(weather_condition) = 1 OR weather_condition IS NOT NULL)
    AND (grouping(time_of_day) = 1 OR time_of_day IS NOT NULL)
