-- uses: accepted_records
SELECT cells[1]::BIGINT AS trip_id, cells[2] AS weather_condition, cells[3] AS road_type,
    cells[4]::DOUBLE AS visibility_score, cells[5] AS road_condition
FROM accepted_records
WHERE file_name = 'environment.csv'
