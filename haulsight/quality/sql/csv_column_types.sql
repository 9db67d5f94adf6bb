-- uses: split_lines, file_headers, source_columns
WITH cells AS (
    SELECT h.delivery_id, h.file_name, position, column_name, fields[position] AS field
    FROM (
        SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
        FROM file_headers
    ) h
    LEFT JOIN split_lines l ON l.delivery_id = h.delivery_id AND l.file_name = h.file_name
        AND len(fields) <= len(names) AND fields <> names
)
SELECT delivery_id, file_name, position, column_name,
    replace(lower(data_type), 'varchar', 'string') AS declared_type,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (is_whole) THEN 'bigint'
        WHEN count(*) FILTER (is_numeral) THEN 'double'
        WHEN count(*) FILTER (is_date) THEN 'date'
        WHEN count(*) FILTER (is_flag) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(*) FILTER (is_whole) AS fits_bigint,
    count(*) FILTER (is_numeral) AS fits_double,
    count(*) FILTER (is_date) AS fits_date,
    count(*) FILTER (is_flag) AS fits_boolean
FROM (${tested_fields})
LEFT JOIN source_columns USING (file_name, column_name)
GROUP BY ALL
