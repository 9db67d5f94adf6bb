-- uses: trip_messages
SELECT * EXCLUDE (message_id, recorded_at)
FROM trip_messages
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY recorded_at DESC, message_id DESC) = 1
