-- uses: source_cells, valid_ranges
SELECT source AS table_name, column_name, row_id,
    try_cast(cell AS DOUBLE) AS value,
    if(value < low, 'below', 'above') AS side,
    if(value < low, low, high)::DOUBLE AS bound
FROM source_cells JOIN valid_ranges USING (source, column_name)
WHERE value NOT BETWEEN low AND high
