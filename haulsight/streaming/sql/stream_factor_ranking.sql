-- uses: factor_ranks
SELECT * FROM factor_ranks
