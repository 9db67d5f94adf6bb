-- uses: trip_rows, driver_rows, vehicle_rows, environment_rows, incident_reports
WITH
    t AS (WITH candidates AS (SELECT *, trip_id AS id FROM trip_rows) ${fullest_rows}),
    d AS (WITH candidates AS (SELECT *, driver_id AS id FROM driver_rows) ${fullest_rows}),
    v AS (WITH candidates AS (SELECT *, vehicle_id AS id FROM vehicle_rows) ${fullest_rows}),
    e AS (WITH candidates AS (SELECT *, trip_id AS id FROM environment_rows) ${fullest_rows}),
    outcomes AS (
        SELECT trip_id,
            count(incident_type) AS incident_count,
            coalesce(sum(damage_cost_usd), 0) AS total_damage_cost,
            coalesce(bool_or(injury_reported), false) AS any_injury,
            CASE
                WHEN bool_or(severity = 'High') THEN 'High'
                WHEN bool_or(severity = 'Medium') THEN 'Medium'
                WHEN bool_or(severity = 'Low') THEN 'Low'
            END AS worst_severity
        FROM t
        LEFT JOIN (SELECT DISTINCT * FROM incident_reports WHERE incident_type IS NOT NULL)
            USING (trip_id)
        GROUP BY trip_id
    )
SELECT *
FROM t
LEFT JOIN d USING (driver_id)
LEFT JOIN v USING (vehicle_id)
LEFT JOIN e USING (trip_id)
JOIN outcomes USING (trip_id)
