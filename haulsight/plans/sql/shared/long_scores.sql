-- uses: analytical
-- One row per analytical row and score.
FROM (
    SELECT had_incident, region, vehicle_type, strftime(trip_date, '%Y-%m') AS period,
        COLUMNS('^risk_')::DOUBLE
    FROM analytical
) UNPIVOT INCLUDE NULLS (score FOR risk_column IN (COLUMNS('^risk_')))
