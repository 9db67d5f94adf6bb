-- uses: incident_reports
SELECT year(trip_date)::INT AS year, month(trip_date)::INT AS month,
    row_number() OVER (
        PARTITION BY year, month
        ORDER BY damage_cost_usd DESC, incident_id NULLS LAST, trip_id, incident_type
    )::INT AS position,
    incident_id, trip_id, trip_date, incident_type, damage_cost_usd
FROM (SELECT DISTINCT * FROM incident_reports)
JOIN (SELECT trip_id, min(trip_date) AS trip_date FROM trips GROUP BY trip_id) USING (trip_id)
WHERE incident_type IS NOT NULL AND damage_cost_usd BETWEEN 0 AND 200000 AND trip_date IS NOT NULL
QUALIFY position <= 10
