-- What each `field` in `cells`, which the statement that includes this one defines, can be read as.
SELECT *,
    CASE WHEN field NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN field END AS cell,
    regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_numeral,
    is_numeral AND (try_cast(cell AS DECIMAL(38, 19)) = try_cast(cell AS BIGINT)) IS TRUE
        AS is_whole,
    regexp_full_match(cell, '\d{4}-\d{2}-\d{2}')
        AND (try_cast(cell AS DATE) >= DATE '0001-01-01') IS TRUE AS is_date,
    lower(cell) IN ('1', '0', 'true', 'false') AS is_flag
FROM cells
