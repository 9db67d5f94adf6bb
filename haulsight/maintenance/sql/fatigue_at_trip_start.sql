-- uses: driver_messages
WITH reports AS (
    FROM driver_messages
    WHERE fatigue_score IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY driver_id, recorded_at)
)
SELECT trip_id, t.driver_id, trip_date, fatigue_score,
    recorded_at AS reported_at,
    (trip_date - recorded_at::DATE)::INT AS report_age_days
FROM trips t
ASOF LEFT JOIN reports r ON t.driver_id = r.driver_id AND trip_date::TIMESTAMP >= recorded_at
