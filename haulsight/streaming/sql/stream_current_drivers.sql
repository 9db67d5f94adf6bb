-- uses: driver_rows, driver_messages
SELECT * EXCLUDE (message_id, recorded_at), recorded_at AS updated_at
FROM driver_messages
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY recorded_at DESC, message_id DESC) = 1
UNION ALL
SELECT *, NULL FROM driver_rows ANTI JOIN driver_messages USING (driver_id)
