-- uses: source_names, loaded_files
-- What a load adds to the audit log, apart from the time of loading.
SELECT
    (SELECT coalesce(max(log_id), 0) FROM ingestion_log)
        + row_number() OVER (ORDER BY delivery_id, load_order) AS log_id,
    delivery_id, source,
    coalesce(rows_ingested, 0) AS rows_ingested,
    coalesce(rows_rejected, 0) AS rows_rejected,
    coalesce(column_count, 0) AS column_count,
    CASE WHEN missing IS NULL THEN 'SKIPPED' WHEN missing = [] THEN 'SUCCESS' ELSE 'WARNING' END
        AS status,
    CASE status
        WHEN 'SKIPPED' THEN 'File not found'
        WHEN 'WARNING' THEN 'Missing columns: ' || array_to_string(missing, ', ')
        ELSE ''
    END AS notes
FROM (SELECT DISTINCT delivery_id, unnest((SELECT list(source) FROM source_names)) AS source
    FROM csv_lines)
JOIN source_names USING (source)
LEFT JOIN loaded_files USING (delivery_id, file_name)
