-- uses: long_scores, score_labels
-- The area follows from the mean rank of the incident rows, as in the Mann-Whitney test.
WITH ranked AS (
    SELECT risk_column, had_incident,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        sum(had_incident) OVER rising / sum(had_incident) OVER whole
            - sum(1 - had_incident) OVER rising / sum(1 - had_incident) OVER whole AS gap
    FROM long_scores
    WHERE score IS NOT NULL
    WINDOW whole AS (PARTITION BY risk_column), rising AS (PARTITION BY risk_column ORDER BY score)
)
SELECT risk_column,
    count(*) FILTER (had_incident = 1) AS incident_rows,
    count(*) FILTER (had_incident = 0) AS other_rows,
    (avg(mid_rank) FILTER (had_incident = 1) - (incident_rows + 1) / 2) / nullif(other_rows, 0)
        AS auc,
    CASE WHEN incident_rows > 0 AND other_rows > 0 THEN max(abs(gap)) END AS ks
FROM score_labels LEFT JOIN ranked USING (risk_column)
GROUP BY risk_column
