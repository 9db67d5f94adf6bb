-- uses: trip_rows, driver_rows, vehicle_rows, environment_rows, incident_reports, source_columns
-- Every value of the five sources as text, with its row's key and place in the sorted table.
WITH texts AS (
    SELECT 'trips' AS source, trip_id AS row_id, row_number() OVER (ORDER BY t) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM trip_rows t
    UNION ALL BY NAME
    SELECT 'drivers' AS source, driver_id AS row_id, row_number() OVER (ORDER BY t) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM driver_rows t
    UNION ALL BY NAME
    SELECT 'vehicles' AS source, vehicle_id AS row_id, row_number() OVER (ORDER BY t) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM vehicle_rows t
    UNION ALL BY NAME
    SELECT 'environment' AS source, trip_id AS row_id, row_number() OVER (ORDER BY t) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM environment_rows t
    UNION ALL BY NAME
    SELECT 'incidents' AS source, incident_id AS row_id, row_number() OVER (ORDER BY t) AS row_no,
        COLUMNS(*)::VARCHAR
    FROM incident_reports t
)
SELECT source, row_id, row_no, column_name, data_type, cell
FROM (
    FROM texts UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source, row_id, row_no)))
    )
)
JOIN source_columns USING (source, column_name)
