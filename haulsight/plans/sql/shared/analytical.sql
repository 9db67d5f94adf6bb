-- uses: trip_rows, driver_rows, vehicle_rows, environment_rows, incident_reports
WITH joined AS (
    SELECT * EXCLUDE (incident_id), (incident_type IS NOT NULL)::INT AS had_incident
    FROM trip_rows
    LEFT JOIN driver_rows USING (driver_id)
    LEFT JOIN vehicle_rows USING (vehicle_id)
    LEFT JOIN environment_rows USING (trip_id)
    LEFT JOIN incident_reports USING (trip_id)
)
SELECT *, year(trip_date)::INT AS year, month(trip_date)::INT AS month FROM (${scored_rows})
