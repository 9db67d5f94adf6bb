-- uses: analytical, upsert_trips, latest_trips
WITH marked AS (
    SELECT 'before' AS side, trip_id, trip_date, incident_type, speed_violation FROM analytical
    UNION ALL
    SELECT 'after', trip_id, trip_date, incident_type, speed_violation
    FROM upsert_trips
    LEFT JOIN drivers USING (driver_id)
    LEFT JOIN vehicles USING (vehicle_id)
    LEFT JOIN environment USING (trip_id)
    LEFT JOIN incidents USING (trip_id)
)
SELECT coalesce(strftime(trip_date, '%Y-%m'), 'undated') AS period,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(incident_type) FILTER (side = 'after') AS incident_rows_after,
    count(*) FILTER (side = 'after' AND speed_violation) AS speeding_rows_after,
    bool_or(trip_id IN (SELECT trip_id FROM latest_trips)) IS TRUE AS rewritten
FROM marked
GROUP BY period
