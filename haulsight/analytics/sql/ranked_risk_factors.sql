-- uses: factor_ranks, score_labels
SELECT risk_column,
    round_even(abs(correlation) * 10000, 0) / 10000 AS correlation,
    risk_label, rank,
    if(rank <= 3, 'Top 3', 'Other') AS is_top_3
FROM factor_ranks JOIN score_labels USING (risk_column)
