-- uses: long_scores
WITH correlations AS (
    SELECT dimension, segment, risk_column,
        round(corr(score, had_incident), 9) AS correlation, count(*) AS pair_rows
    FROM (
        SELECT *,
            unnest(['region', 'vehicle_type', 'month']) AS dimension,
            unnest([region, vehicle_type, period]) AS segment
        FROM long_scores
    )
    WHERE segment IS NOT NULL AND isfinite(score)
    GROUP BY ALL
    HAVING min(score) < max(score) AND min(had_incident) < max(had_incident)
)
SELECT dimension, segment,
    row_number() OVER (
        PARTITION BY dimension, segment ORDER BY abs(correlation) DESC, risk_column
    )::INT AS position,
    risk_column, correlation, pair_rows
FROM correlations
QUALIFY position <= 3
