-- uses: accepted_records
SELECT cells[1]::BIGINT AS driver_id, cells[2]::BIGINT AS driver_age,
    cells[3]::DOUBLE AS experience_years, cells[4]::DOUBLE AS fatigue_score,
    cells[5] AS license_class, cells[6] AS region
FROM accepted_records
WHERE file_name = 'drivers.csv'
