-- uses: analytical
SELECT region, year, month, count(*) AS row_count, count(incident_type) AS incident_rows,
    (SELECT count(DISTINCT driver_id) FROM drivers d WHERE d.region = a.region)
        AS registered_drivers
FROM analytical a
WHERE region IS NOT NULL AND year IS NOT NULL
GROUP BY region, year, month
