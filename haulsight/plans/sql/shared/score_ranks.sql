-- Ranks the scores in `scored`, which the statement that includes this one defines.
SELECT risk_column,
    count(score) AS pair_rows,
    count(score) FILTER (had_incident = 1) AS incident_rows,
    CASE WHEN min(score) < max(score) AND min(had_incident) < max(had_incident)
        THEN corr(score, had_incident)
    END AS correlation,
    row_number() OVER (ORDER BY round(abs(correlation), 13) DESC NULLS LAST, risk_column)::INT
        AS rank
FROM score_labels
LEFT JOIN (
    FROM (UNPIVOT (SELECT had_incident, COLUMNS('^risk_')::DOUBLE FROM scored)
        ON COLUMNS('^risk_') INTO NAME risk_column VALUE score)
    WHERE isfinite(score)
) USING (risk_column)
GROUP BY risk_column
