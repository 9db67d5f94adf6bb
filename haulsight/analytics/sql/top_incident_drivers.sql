-- uses: ranked_risk_factors
SELECT rank AS position, risk_column, risk_label, correlation
FROM ranked_risk_factors
WHERE rank <= 3
