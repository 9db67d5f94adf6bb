-- uses: file_headers, judged_lines
SELECT delivery_id, file_name, missing, len(names) AS column_count,
    count(line_no) - count(reason) AS rows_ingested,
    count(reason) AS rows_rejected
FROM file_headers LEFT JOIN judged_lines USING (delivery_id, file_name)
GROUP BY ALL
