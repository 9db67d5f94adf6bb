-- uses: source_names, loaded_files
SELECT 'stg_' || source AS table_name, delivery_id,
    coalesce(rows_ingested, 0) AS row_count,
    coalesce(column_count, 0)::INT AS column_count
FROM source_names LEFT JOIN loaded_files USING (file_name)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY delivery_id DESC) = 1
