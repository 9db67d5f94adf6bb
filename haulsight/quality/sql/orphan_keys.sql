SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'trips', 'driver_id', 'drivers', driver_id FROM trips ANTI JOIN drivers USING (driver_id)
    UNION ALL
    SELECT 'trips', 'vehicle_id', 'vehicles', vehicle_id
    FROM trips ANTI JOIN vehicles USING (vehicle_id)
    UNION ALL
    SELECT 'environment', 'trip_id', 'trips', trip_id
    FROM environment ANTI JOIN trips USING (trip_id)
    UNION ALL
    SELECT 'incidents', 'trip_id', 'trips', trip_id FROM incidents ANTI JOIN trips USING (trip_id)
) AS orphans(child_table, child_column, parent_table, key_value)
GROUP BY ALL
