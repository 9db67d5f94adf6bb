-- uses: source_names
-- The non-empty lines of the five sources' files with their fields; null if quoting is broken.
SELECT delivery_id, file_name, source, line_no, line,
    line_no = min(line_no) OVER (PARTITION BY delivery_id, file_name) AS is_header,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM (
    SELECT * REPLACE (if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS line) FROM csv_lines
)
JOIN source_names USING (file_name)
WHERE line <> ''
