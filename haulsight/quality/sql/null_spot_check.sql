-- uses: source_columns, source_cells
SELECT source AS table_name, column_name,
    count(row_no) AS rows_checked,
    count(row_no) - count(cell) AS null_count,
    if(null_count > 0, 'FAIL', 'PASS') AS status
FROM source_columns LEFT JOIN (FROM source_cells WHERE row_no <= 1000) USING (source, column_name)
GROUP BY source, column_name
