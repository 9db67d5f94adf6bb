-- uses: analytical
WITH rates AS (
    SELECT time_of_day, road_type, avg(had_incident) AS incident_rate
    FROM analytical
    WHERE time_of_day IS NOT NULL AND road_type IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT road_type,
        unnest(['Morning', 'Afternoon', 'Evening', 'Night']) AS time_of_day,
        unnest(range(4)) AS place
    FROM (SELECT DISTINCT road_type FROM rates)
)
SELECT time_of_day, road_type,
    dense_rank() OVER (ORDER BY place)::INT AS row_position,
    dense_rank() OVER (ORDER BY road_type)::INT AS column_position,
    incident_rate
FROM grid LEFT JOIN rates USING (time_of_day, road_type)
WHERE time_of_day IN (SELECT time_of_day FROM rates)
