WITH seen(column_name, value, scored) AS (
    SELECT 'time_of_day', time_of_day, ['Morning', 'Afternoon', 'Evening', 'Night'] FROM trips
    UNION ALL
    SELECT 'weather_condition', weather_condition,
        ['Clear', 'Windy', 'Rainy', 'Foggy', 'Snowy', 'Stormy']
    FROM environment
    UNION ALL
    SELECT 'road_type', road_type, ['Highway', 'Urban', 'Rural', 'Coastal', 'Mountain']
    FROM environment
)
SELECT column_name, value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    CASE WHEN regexp_full_match(value, ' *[A-Za-z]+ *')
        THEN [name FOR name IN scored IF lower(name) = lower(trim(value))][1]
    END AS suggestion
FROM seen
GROUP BY column_name, value, scored
QUALIFY list_contains(scored, value) IS NOT TRUE
