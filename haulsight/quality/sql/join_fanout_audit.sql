WITH
    after_1 AS (SELECT trip_id, vehicle_id FROM trips LEFT JOIN drivers USING (driver_id)),
    after_2 AS (SELECT trip_id FROM after_1 LEFT JOIN vehicles USING (vehicle_id)),
    after_3 AS (SELECT trip_id FROM after_2 LEFT JOIN environment USING (trip_id)),
    entering(step, matches) AS (
        SELECT 1, (SELECT count(*) FROM drivers o WHERE o.driver_id = t.driver_id) FROM trips t
        UNION ALL
        SELECT 2, (SELECT count(*) FROM vehicles o WHERE o.vehicle_id = t.vehicle_id) FROM after_1 t
        UNION ALL
        SELECT 3, (SELECT count(*) FROM environment o WHERE o.trip_id = t.trip_id) FROM after_2 t
        UNION ALL
        SELECT 4, (SELECT count(*) FROM incidents o WHERE o.trip_id = t.trip_id) FROM after_3 t
    )
SELECT step, joined_table,
    count(matches) AS rows_in,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS rows_out,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches > 1) AS multiplied_rows,
    coalesce(max(matches), 0) AS max_matches
FROM (VALUES (1, 'drivers'), (2, 'vehicles'), (3, 'environment'), (4, 'incidents'))
    AS steps(step, joined_table)
LEFT JOIN entering USING (step)
GROUP BY step, joined_table
