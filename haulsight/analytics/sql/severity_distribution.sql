-- uses: analytical
SELECT severity, count(*) AS incident_count,
    round_even(count(*) / sum(count(*)) OVER () * 100 * 10, 0) / 10 AS share_pct
FROM analytical
WHERE had_incident = 1 AND severity IS NOT NULL
GROUP BY severity
