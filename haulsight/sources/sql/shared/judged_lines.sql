-- uses: split_lines, file_headers, line_cells
SELECT delivery_id, file_name, line_no, line,
    CASE
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
        WHEN column_name IS NOT NULL THEN 'unreadable_value'
    END AS reason,
    CASE WHEN reason = 'unreadable_value' THEN column_name END AS bad_column,
    CASE WHEN reason = 'unreadable_value' THEN cell END AS bad_value
FROM split_lines
JOIN file_headers USING (delivery_id, file_name)
LEFT JOIN (
    FROM line_cells WHERE NOT readable
    QUALIFY row_number() OVER (PARTITION BY delivery_id, file_name, line_no ORDER BY place) = 1
) USING (delivery_id, file_name, line_no)
WHERE NOT is_header
