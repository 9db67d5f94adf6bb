-- uses: pair_names, score_pairs
SELECT name_a AS column_a, name_b AS column_b, count(x) AS pair_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 12) END AS correlation
FROM pair_names
LEFT JOIN (FROM score_pairs WHERE isfinite(x) AND isfinite(y)) USING (name_a, name_b)
GROUP BY name_a, name_b
