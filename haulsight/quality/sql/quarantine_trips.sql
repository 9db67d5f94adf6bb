-- uses: trip_rows
FROM (
    SELECT * EXCLUDE (filled), concat_ws(',',
        CASE WHEN filled < 9 THEN 'null_value' END,
        CASE WHEN count(trip_id) OVER (PARTITION BY trip_id) > 1 THEN 'duplicate_id' END,
        CASE WHEN distance_km NOT BETWEEN 0 AND 2000 OR duration_min NOT BETWEEN 1 AND 1440
            OR route_risk_rating NOT BETWEEN 0 AND 10 THEN 'out_of_range' END,
        CASE WHEN NOT EXISTS (FROM drivers d WHERE d.driver_id = t.driver_id)
            THEN 'unknown_driver' END,
        CASE WHEN NOT EXISTS (FROM vehicles v WHERE v.vehicle_id = t.vehicle_id)
            THEN 'unknown_vehicle' END
    ) AS reasons
    FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled FROM trip_rows) t
)
WHERE reasons <> ''
