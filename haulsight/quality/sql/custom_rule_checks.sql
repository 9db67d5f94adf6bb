SELECT rule_no, if(violations = 0, 'PASS', 'FAIL') AS status, violations, error
FROM (VALUES
    (1, (SELECT count(*) FROM trip_feed WHERE trip_date IS NULL), NULL),
    (2, (SELECT count(*) - count(DISTINCT message_id) FROM trip_feed), NULL),
    (3, (SELECT count(*) FROM trip_feed
        WHERE NOT isnan(distance_km) AND distance_km NOT BETWEEN 0 AND 2000), NULL),
    (4, NULL, 'Table trip_feed has no column fuel_litres'),
    (5, (SELECT count(*) FROM trip_feed ANTI JOIN drivers USING (driver_id)), NULL),
    (6, (SELECT count(*) FROM trip_feed ANTI JOIN environment USING (trip_id)), NULL),
    (7, NULL, 'Unknown table trailers'),
    (8, (SELECT count(*) FROM trip_feed
        WHERE NOT isnan(route_risk_rating) AND route_risk_rating NOT BETWEEN 0 AND 10), NULL)
) AS results(rule_no, violations, error)
