-- uses: trip_messages, incident_messages
SELECT i.message_id AS incident_message_id, t.message_id AS trip_message_id,
    incident_id, i.trip_id, severity, driver_id, vehicle_id,
    floor((epoch_us(i.recorded_at) - epoch_us(t.recorded_at)) / 1e6)::BIGINT AS lag_seconds
FROM incident_messages i
LEFT JOIN trip_messages t ON t.trip_id = i.trip_id
    AND t.recorded_at BETWEEN i.recorded_at - INTERVAL 7 DAY AND i.recorded_at + INTERVAL 2 HOUR
WHERE withdrawn IS NOT TRUE
