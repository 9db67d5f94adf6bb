-- uses: source_columns, source_cells
SELECT source AS table_name, column_name,
    count(row_no) AS row_count,
    count(row_no) - count(cell) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    max(if(data_type = 'VARCHAR', length(cell), NULL))::INT AS max_length
FROM (
    SELECT *,
        CASE WHEN data_type IN ('BIGINT', 'DOUBLE') AND NOT ends_with(column_name, '_id')
            THEN try_cast(cell AS DOUBLE)
        END AS number
    FROM source_columns LEFT JOIN source_cells USING (source, column_name, data_type)
)
GROUP BY source, column_name
