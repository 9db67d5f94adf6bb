SELECT * REPLACE (if(isnan(visibility_score), NULL, visibility_score) AS visibility_score)
FROM environment
