-- uses: incident_reports
-- Totals after each step of the joins; a line of the statement is what its step changes.
WITH
    typed AS (FROM incident_reports WHERE incident_type IS NOT NULL),
    on_trips AS (FROM typed JOIN trips USING (trip_id)),
    on_drivers AS (FROM on_trips LEFT JOIN drivers USING (driver_id)),
    on_vehicles AS (FROM on_drivers LEFT JOIN vehicles USING (vehicle_id)),
    on_conditions AS (FROM on_vehicles LEFT JOIN environment USING (trip_id)),
    costs(step, cost) AS (
        SELECT 1, damage_cost_usd FROM incident_reports
        UNION ALL SELECT 2, damage_cost_usd FROM typed
        UNION ALL SELECT 3, damage_cost_usd FROM typed SEMI JOIN trips USING (trip_id)
        UNION ALL SELECT 4, damage_cost_usd FROM on_trips
        UNION ALL SELECT 5, damage_cost_usd FROM on_drivers
        UNION ALL SELECT 6, damage_cost_usd FROM on_vehicles
        UNION ALL SELECT unnest([7, 8]), damage_cost_usd FROM on_conditions
    ),
    totals AS (
        SELECT step::INT AS step, item, count(costs.step) AS n,
            coalesce(sum(try_cast(cost AS DECIMAL(30, 10))), 0) AS total
        FROM unnest([
            'reported', 'without_type', 'unknown_trip', 'repeated_trip', 'repeated_driver',
            'repeated_vehicle', 'repeated_conditions', 'dashboard'
        ]) WITH ORDINALITY AS lines(item, step)
        LEFT JOIN costs USING (step)
        GROUP BY ALL
    )
SELECT step, item,
    n - if(step IN (1, 8), 0, lag(n) OVER (ORDER BY step)) AS incident_rows,
    (total - if(step IN (1, 8), 0, lag(total) OVER (ORDER BY step)))::DOUBLE AS damage_cost
FROM totals
