-- uses: accepted_records
SELECT cells[1]::BIGINT AS incident_id, cells[2]::BIGINT AS trip_id, cells[3] AS incident_type,
    cells[4] AS severity, cells[5]::BOOLEAN AS injury_reported, cells[6]::DOUBLE AS damage_cost_usd
FROM accepted_records
WHERE file_name = 'incidents.csv'
