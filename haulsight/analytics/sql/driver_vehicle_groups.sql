-- Each driver takes the least label among those who share a vehicle, until none changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT driver_id, vehicle_id
    FROM trips SEMI JOIN drivers USING (driver_id) SEMI JOIN vehicles USING (vehicle_id)
), labels(driver_id, label) USING KEY (driver_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM drivers WHERE driver_id IS NOT NULL
    UNION ALL
    SELECT driver_id, min(offered)
    FROM (
        SELECT vehicle_id, min(label) AS offered
        FROM labels JOIN links USING (driver_id)
        GROUP BY vehicle_id
    )
    JOIN links USING (vehicle_id)
    JOIN recurring.labels held USING (driver_id)
    WHERE offered < held.label
    GROUP BY driver_id
), members AS (
    SELECT 'driver' AS member_type, driver_id AS member_id, label AS group_driver_id FROM labels
    UNION ALL
    SELECT 'vehicle', vehicle_id, min(label)
    FROM vehicles LEFT JOIN links USING (vehicle_id) LEFT JOIN labels USING (driver_id)
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
)
SELECT *,
    count(*) FILTER (member_type = 'driver') OVER together AS group_drivers,
    if(group_driver_id IS NULL, 1, count(*) FILTER (member_type = 'vehicle') OVER together)
        AS group_vehicles
FROM members
WINDOW together AS (PARTITION BY group_driver_id)
