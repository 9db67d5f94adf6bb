-- uses: analytical, score_labels
WITH scored AS (FROM analytical) FROM (${score_ranks})
