-- uses: full_run
SELECT * FROM (VALUES
    ('stg_trips', (SELECT count(*) FROM trips)),
    ('stg_drivers', (SELECT count(*) FROM drivers)),
    ('stg_vehicles', (SELECT count(*) FROM vehicles)),
    ('stg_environment', (SELECT count(*) FROM environment)),
    ('stg_incidents', (SELECT count(*) FROM incidents)),
    ('ingestion_log', (SELECT 5 * count(DISTINCT delivery_id) FROM csv_lines)),
    ('validation_report', (SELECT count(*) FROM validate_sources)),
    ('risk_analytical', (SELECT count(*) FROM analytical)),
    ('risk_factor_summary', (SELECT count(*) FROM analytical)),
    ('risk_correlations', (SELECT count(*) FROM full_run))
) AS stored(table_name, row_count)
