-- uses: weather_summary, merge_incident_changes
SELECT weather_condition,
    any_value(earlier.total_incidents) AS incidents_before,
    count(*) AS total_trips,
    count(incident_type) AS total_incidents,
    coalesce(avg(damage_cost_usd), 0) AS avg_damage_cost
FROM trips
LEFT JOIN drivers USING (driver_id)
LEFT JOIN vehicles USING (vehicle_id)
LEFT JOIN environment USING (trip_id)
LEFT JOIN merge_incident_changes USING (trip_id)
JOIN weather_summary earlier USING (weather_condition)
GROUP BY weather_condition
