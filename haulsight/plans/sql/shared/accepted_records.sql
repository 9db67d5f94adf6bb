-- uses: line_cells, judged_lines
SELECT delivery_id, file_name, line_no, list(cell ORDER BY place) AS cells
FROM line_cells JOIN judged_lines USING (delivery_id, file_name, line_no)
WHERE reason IS NULL
GROUP BY ALL
