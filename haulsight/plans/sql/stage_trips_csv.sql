-- uses: accepted_records
SELECT delivery_id,
    cells[1]::BIGINT AS trip_id,
    cells[2]::BIGINT AS driver_id,
    cells[3]::BIGINT AS vehicle_id,
    cells[4]::DATE AS trip_date,
    cells[5] AS time_of_day,
    cells[6]::DOUBLE AS distance_km,
    cells[7]::BIGINT AS duration_min,
    cells[8]::DOUBLE AS route_risk_rating,
    cells[9]::BOOLEAN AS speed_violation
FROM accepted_records
WHERE file_name = 'trips.csv'
