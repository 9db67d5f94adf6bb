-- uses: score_labels
SELECT name_a, unnest(names) AS name_b
FROM (
    SELECT names, unnest(names) AS name_a
    FROM (SELECT list(risk_column) || ['had_incident'] AS names FROM score_labels)
)
