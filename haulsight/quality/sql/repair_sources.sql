-- uses: source_names, source_cells, valid_ranges
WITH spellings(source, column_name, known) AS (VALUES
    ('trips', 'time_of_day', ['Morning', 'Afternoon', 'Evening', 'Night']),
    ('environment', 'weather_condition', ['Clear', 'Windy', 'Rainy', 'Foggy', 'Snowy', 'Stormy']),
    ('environment', 'road_type', ['Highway', 'Urban', 'Rural', 'Coastal', 'Mountain']),
    ('incidents', 'severity', ['Low', 'Medium', 'High']),
    ('drivers', 'license_class', ['A', 'B', 'C', 'D']),
    ('environment', 'road_condition', ['Dry', 'Wet', 'Icy', 'Under Repair']),
    ('incidents', 'incident_type',
        ['Near Miss', 'Breakdown', 'Collision', 'Cargo Spill', 'Rollover']),
    ('drivers', 'region', []),
    ('vehicles', 'vehicle_type', [])
), spelled AS (
    SELECT *, trim(cell, ' ') AS trimmed,
        translate(trimmed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
        count(*) OVER (PARTITION BY column_name, trimmed) AS uses
    FROM source_cells
), mended AS (
    SELECT source, row_no, column_name, cell,
        CASE
            WHEN try_cast(cell AS DOUBLE) NOT BETWEEN low AND high THEN NULL
            WHEN known = []
                THEN first(trimmed) OVER (PARTITION BY column_name, plain ORDER BY uses DESC, trimmed)
            ELSE coalesce([v FOR v IN known IF lower(v) = plain][1], cell)
        END AS new_cell
    FROM spelled
    LEFT JOIN valid_ranges USING (source, column_name)
    LEFT JOIN spellings USING (source, column_name)
)
SELECT source AS table_name, column_name, repair,
    count(*) FILTER (cell IS DISTINCT FROM new_cell) AS row_count
FROM (
    SELECT source, column_name, 'cleared' AS repair FROM valid_ranges
    UNION ALL
    SELECT source, column_name, 'respelled' FROM spellings
)
LEFT JOIN mended USING (source, column_name)
GROUP BY ALL
UNION ALL
SELECT source, NULL, 'dropped', count(cells) - count(DISTINCT cells)
FROM source_names
LEFT JOIN (
    SELECT source, row_no, list(new_cell ORDER BY column_name) AS cells FROM mended GROUP BY ALL
) USING (source)
GROUP BY source
