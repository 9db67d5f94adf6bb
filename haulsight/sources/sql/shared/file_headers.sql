-- uses: split_lines, source_columns
SELECT delivery_id, file_name, required, coalesce(fields, []) AS names,
    list_sort([name FOR name IN required IF NOT list_contains(coalesce(fields, []), name)])
        AS missing
FROM (SELECT DISTINCT delivery_id, file_name FROM csv_lines)
JOIN (
    SELECT file_name, list(column_name ORDER BY place) AS required FROM source_columns GROUP BY ALL
) USING (file_name)
LEFT JOIN (FROM split_lines WHERE is_header) USING (delivery_id, file_name)
