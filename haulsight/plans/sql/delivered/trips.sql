-- uses: stage_trips_csv
-- The statements in this folder stand in for the input tables, with the delivered records.
SELECT * EXCLUDE (delivery_id) FROM stage_trips_csv
