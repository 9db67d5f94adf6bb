-- uses: source_names
SELECT source, file_name, column_name, ordinal_position AS place, data_type
FROM source_names JOIN information_schema.columns ON table_name = source
