-- uses: trip_messages, driver_rows, vehicle_rows, environment_rows
WITH joined AS (
    FROM trip_messages
    LEFT JOIN driver_rows USING (driver_id)
    LEFT JOIN vehicle_rows USING (vehicle_id)
    LEFT JOIN environment_rows USING (trip_id)
)
SELECT message_id, trip_id, driver_id, vehicle_id, COLUMNS('^risk_') FROM (${scored_rows})
