-- uses: split_lines, file_headers, source_columns
-- What each data line holds for each required column, and whether that can be read.
WITH cells AS (
    SELECT *, fields[list_position(names, column_name)] AS field
    FROM split_lines
    JOIN file_headers USING (delivery_id, file_name)
    JOIN source_columns USING (file_name, source)
    WHERE NOT is_header
)
SELECT delivery_id, file_name, line_no, column_name, place, cell,
    cell IS NULL OR CASE data_type
        WHEN 'DOUBLE' THEN is_numeral
        WHEN 'BIGINT' THEN is_whole
        WHEN 'DATE' THEN is_date
        WHEN 'BOOLEAN' THEN is_flag
        ELSE true
    END AS readable
FROM (${tested_fields})
