-- uses: validate_sources
SELECT count(*) AS total_checks,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed,
    failed = 0 AS safe_to_proceed
FROM validate_sources
