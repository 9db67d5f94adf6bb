-- uses: accepted_records
SELECT cells[1]::BIGINT AS vehicle_id, cells[2]::BIGINT AS vehicle_age,
    cells[3]::DOUBLE AS maintenance_score, cells[4]::BOOLEAN AS cargo_weight_compliance,
    cells[5] AS vehicle_type, cells[6]::BIGINT AS mileage
FROM accepted_records
WHERE file_name = 'vehicles.csv'
