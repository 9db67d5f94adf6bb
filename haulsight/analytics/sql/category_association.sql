-- uses: analytical
WITH names AS (
    SELECT unnest([
        'time_of_day', 'weather_condition', 'road_type', 'road_condition', 'license_class',
        'region', 'vehicle_type'
    ]) AS column_name
), counts AS (
    SELECT column_name, level, count(*) AS n, sum(had_incident) AS hits
    FROM (
        UNPIVOT analytical
        ON time_of_day, weather_condition, road_type, road_condition, license_class, region,
            vehicle_type
        INTO NAME column_name VALUE level
    )
    GROUP BY ALL
), compared AS (
    SELECT *, n * (sum(hits) OVER whole / sum(n) OVER whole) AS expected
    FROM counts
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(level) AS levels,
    CASE WHEN levels > 1 AND sum(hits) NOT IN (0, row_count)
        THEN sum((hits - expected) ** 2 / expected + (hits - expected) ** 2 / (n - expected))
    END AS chi_square,
    sqrt(chi_square / row_count) AS cramers_v
FROM names LEFT JOIN compared USING (column_name)
GROUP BY column_name
