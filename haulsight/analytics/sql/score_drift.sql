-- uses: long_scores
WITH counts AS (
    SELECT period, risk_column, if(score BETWEEN 0 AND 10, floor(score), 11) AS bin, count(*) AS n
    FROM long_scores
    WHERE period IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT period, risk_column, bin, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(12)) AS bin FROM (SELECT DISTINCT period, risk_column FROM counts))
    LEFT JOIN counts USING (period, risk_column, bin)
), shares AS (
    SELECT *,
        (n + 0.5) / (sum(n) OVER (PARTITION BY period, risk_column) + 6) AS p,
        (sum(n) OVER (PARTITION BY risk_column, bin) + 0.5)
            / (sum(n) OVER (PARTITION BY risk_column) + 6) AS q
    FROM filled
)
SELECT period, risk_column,
    sum(n)::BIGINT AS row_count,
    max(n) FILTER (bin = 11) AS unusable_rows,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY period, risk_column
