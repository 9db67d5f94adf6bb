-- uses: trip_rows, driver_rows, vehicle_rows, environment_rows, incident_reports
SELECT *, if(distinct_rows = 1, 'repeat', 'conflict') AS kind
FROM (
    SELECT 'trips', trip_id, count(*), count(DISTINCT t) FROM trip_rows t GROUP BY 2
    UNION ALL
    SELECT 'drivers', driver_id, count(*), count(DISTINCT t) FROM driver_rows t GROUP BY 2
    UNION ALL
    SELECT 'vehicles', vehicle_id, count(*), count(DISTINCT t) FROM vehicle_rows t GROUP BY 2
    UNION ALL
    SELECT 'environment', trip_id, count(*), count(DISTINCT t) FROM environment_rows t GROUP BY 2
    UNION ALL
    SELECT 'incidents', incident_id, count(*), count(DISTINCT t) FROM incident_reports t GROUP BY 2
) AS counted(table_name, key_value, row_count, distinct_rows)
WHERE key_value IS NOT NULL AND row_count > 1
