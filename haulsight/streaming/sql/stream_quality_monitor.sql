-- uses: trip_messages
SELECT recorded_on,
    count(*) AS messages,
    count(*) FILTER (gaps) AS with_nulls,
    count(*) FILTER (outside) AS out_of_range,
    count(*) FILTER (no_driver) AS unknown_driver,
    count(*) FILTER (no_vehicle) AS unknown_vehicle,
    count(*) FILTER (NOT (gaps OR outside OR no_driver OR no_vehicle)) AS clean
FROM (
    SELECT recorded_at::DATE AS recorded_on,
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 11 AS gaps,
        (distance_km NOT BETWEEN 0 AND 2000 OR duration_min NOT BETWEEN 1 AND 1440
            OR route_risk_rating NOT BETWEEN 0 AND 10) IS TRUE AS outside,
        NOT EXISTS (FROM drivers d WHERE d.driver_id = m.driver_id) AS no_driver,
        NOT EXISTS (FROM vehicles v WHERE v.vehicle_id = m.vehicle_id) AS no_vehicle
    FROM trip_messages m
)
GROUP BY recorded_on
