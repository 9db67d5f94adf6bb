-- uses: factor_ranks
WITH
    t AS (
        FROM (SELECT DISTINCT * FROM trip_rows WHERE COLUMNS(*) IS NOT NULL)
        WHERE distance_km BETWEEN 0 AND 2000 AND duration_min BETWEEN 1 AND 1440
            AND route_risk_rating BETWEEN 0 AND 10
        QUALIFY count(*) OVER (PARTITION BY trip_id) = 1
    ),
    d AS (
        FROM (SELECT DISTINCT * FROM driver_rows WHERE COLUMNS(*) IS NOT NULL)
        WHERE driver_age BETWEEN 16 AND 80 AND experience_years BETWEEN 0 AND 60
            AND fatigue_score BETWEEN 0 AND 10
        QUALIFY count(*) OVER (PARTITION BY driver_id) = 1
    ),
    v AS (
        FROM (SELECT DISTINCT * FROM vehicle_rows WHERE COLUMNS(*) IS NOT NULL)
        WHERE vehicle_age BETWEEN 0 AND 30 AND maintenance_score BETWEEN 0 AND 10
            AND mileage BETWEEN 0 AND 500000
        QUALIFY count(*) OVER (PARTITION BY vehicle_id) = 1
    ),
    e AS (
        FROM (SELECT DISTINCT * FROM environment_rows WHERE COLUMNS(*) IS NOT NULL)
        WHERE visibility_score BETWEEN 0 AND 10
        QUALIFY count(*) OVER (PARTITION BY trip_id) = 1
    ),
    i AS (
        FROM (SELECT DISTINCT * FROM incident_reports WHERE COLUMNS(*) IS NOT NULL)
        WHERE damage_cost_usd BETWEEN 0 AND 200000
        QUALIFY count(*) OVER (PARTITION BY incident_id) = 1
    ),
    joined AS (
        SELECT *, (incident_type IS NOT NULL)::INT AS had_incident
        FROM t JOIN d USING (driver_id) JOIN v USING (vehicle_id) JOIN e USING (trip_id)
        LEFT JOIN i USING (trip_id)
    ),
    scored AS (${scored_rows})
SELECT risk_column,
    raw.pair_rows AS raw_rows, abs(raw.correlation) AS raw_correlation, raw.rank AS raw_rank,
    clean.pair_rows AS clean_rows, abs(clean.correlation) AS clean_correlation,
    clean.rank AS clean_rank
FROM factor_ranks raw JOIN (${score_ranks}) clean USING (risk_column)
