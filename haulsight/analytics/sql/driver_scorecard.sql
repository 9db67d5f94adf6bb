-- uses: trip_outcomes, incident_reports
SELECT driver_id,
    count(*) AS trip_count,
    count(*) FILTER (hit) AS incident_trips,
    incident_trips / trip_count AS incident_rate,
    coalesce(sum(distance_km) FILTER (distance_km BETWEEN 0 AND 2000), 0) AS total_km,
    incident_trips * 100000 / nullif(total_km, 0) AS incident_trips_per_100k_km,
    avg(speed_violation::INT) AS speeding_rate,
    coalesce(sum(cost), 0) AS damage_cost,
    rank() OVER (ORDER BY incident_rate DESC) AS rate_rank
FROM trip_outcomes
LEFT JOIN (
    SELECT trip_id, sum(damage_cost_usd) AS cost FROM incident_reports
    WHERE incident_type IS NOT NULL AND damage_cost_usd BETWEEN 0 AND 200000
    GROUP BY trip_id
) USING (trip_id)
WHERE driver_id IS NOT NULL
GROUP BY driver_id
