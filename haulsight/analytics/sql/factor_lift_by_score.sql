-- uses: long_scores
SELECT risk_column,
    CASE
        WHEN score IS NULL THEN 'missing'
        WHEN score BETWEEN 0 AND 10 THEN floor(score)::INT::VARCHAR
        ELSE 'out_of_range'
    END AS band,
    count(*) AS row_count,
    sum(had_incident)::BIGINT AS incident_rows,
    avg(had_incident) AS incident_rate,
    incident_rate / (SELECT nullif(avg(had_incident), 0) FROM analytical) AS lift
FROM long_scores
GROUP BY risk_column, band
