-- uses: analytical
WITH tables AS (
    SELECT adjusted_for, stratum, count(*) AS n,
        count(*) FILTER (speed_violation AND had_incident = 1) AS a,
        count(*) FILTER (speed_violation AND had_incident = 0) AS b,
        count(*) FILTER (NOT speed_violation AND had_incident = 1) AS c,
        count(*) FILTER (NOT speed_violation AND had_incident = 0) AS d
    FROM (
        SELECT speed_violation, had_incident,
            unnest(['nothing', 'conditions', 'driver', 'vehicle']) AS adjusted_for,
            unnest([
                [], [weather_condition, road_type, time_of_day],
                [driver_id::VARCHAR], [vehicle_id::VARCHAR]
            ]) AS stratum
        FROM analytical
    )
    WHERE speed_violation IS NOT NULL AND list_count(stratum) = len(stratum)
    GROUP BY ALL
)
SELECT adjusted_for, count(n) AS strata, coalesce(sum(n), 0)::BIGINT AS row_count,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio
FROM (SELECT unnest(['nothing', 'conditions', 'driver', 'vehicle']) AS adjusted_for)
LEFT JOIN tables USING (adjusted_for)
GROUP BY adjusted_for
