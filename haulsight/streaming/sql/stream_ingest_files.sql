-- uses: source_names, loaded_files, line_cells, judged_lines
SELECT source,
    count(delivery_id) AS file_count,
    count(*) FILTER (missing <> []) AS warning_files,
    coalesce(sum(rows_ingested), 0)::BIGINT AS rows_staged,
    coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
    (
        SELECT count(DISTINCT try_cast(cell AS BIGINT))
        FROM line_cells JOIN judged_lines USING (delivery_id, file_name, line_no)
        WHERE file_name = source || '.csv' AND place = 1 AND reason IS NULL
    ) AS distinct_ids
FROM source_names LEFT JOIN loaded_files USING (file_name)
GROUP BY source
