-- uses: analytical
SELECT year, month, printf('year=%d/month=%02d', year, month) AS folder, count(*) AS row_count
FROM analytical
WHERE trip_date IS NOT NULL
GROUP BY ALL
