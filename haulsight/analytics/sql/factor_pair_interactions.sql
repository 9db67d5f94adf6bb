-- uses: pair_names, score_pairs
SELECT name_a AS factor_a, name_b AS factor_b,
    count(*) FILTER (x >= 7 AND y >= 7) AS rows_both,
    avg(outcome) FILTER (x < 7 AND y < 7) AS rate_neither,
    avg(outcome) FILTER (x >= 7 AND y < 7) AS rate_a_only,
    avg(outcome) FILTER (x < 7 AND y >= 7) AS rate_b_only,
    avg(outcome) FILTER (x >= 7 AND y >= 7) AS rate_both,
    rate_both * rate_neither / nullif(rate_a_only * rate_b_only, 0) AS synergy
FROM pair_names LEFT JOIN score_pairs USING (name_a, name_b)
WHERE name_a < name_b AND name_a <> 'had_incident'
GROUP BY name_a, name_b
