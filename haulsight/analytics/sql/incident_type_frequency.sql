-- uses: analytical
SELECT incident_type, count(*) AS incident_count FROM analytical WHERE had_incident = 1 GROUP BY ALL
