-- uses: trip_rows
SELECT *,
    EXISTS (FROM incidents i WHERE i.trip_id = t.trip_id AND incident_type IS NOT NULL) AS hit
FROM trip_rows t
