WITH violations AS (
    SELECT driver_id, trip_id, min(recorded_at) AS violated_at
    FROM trip_feed
    WHERE speed_violation AND driver_id IS NOT NULL AND trip_id IS NOT NULL
    GROUP BY ALL
)
SELECT v.*, count(*) AS violations_7d
FROM violations v JOIN violations other USING (driver_id)
WHERE other.violated_at <= v.violated_at AND other.violated_at > v.violated_at - INTERVAL 7 DAY
GROUP BY ALL
HAVING count(*) >= 3
