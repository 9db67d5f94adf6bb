-- uses: working_days
SELECT driver_id, today AS trip_date,
    coalesce(sum(minutes) FILTER (ago < 7), 0)::BIGINT AS minutes_7d,
    (sum(n) FILTER (ago < 30))::BIGINT AS trips_30d,
    (sum(violations) FILTER (ago < 30))::BIGINT AS violations_30d,
    (sum(hits) FILTER (ago < 30))::BIGINT AS incident_trips_30d,
    (min(ago) FILTER (ago > 0 AND hits > 0))::INT AS days_since_incident
FROM (
    SELECT earlier.*, d.trip_date AS today, d.trip_date - earlier.trip_date AS ago
    FROM working_days d
    JOIN working_days earlier
        ON earlier.driver_id = d.driver_id AND earlier.trip_date <= d.trip_date
)
GROUP BY driver_id, today
