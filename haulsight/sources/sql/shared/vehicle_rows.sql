SELECT * REPLACE (if(isnan(maintenance_score), NULL, maintenance_score) AS maintenance_score)
FROM vehicles
