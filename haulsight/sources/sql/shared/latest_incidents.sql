-- uses: incident_messages
SELECT * EXCLUDE (message_id, recorded_at)
FROM incident_messages
WHERE incident_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY recorded_at DESC, message_id DESC) = 1
