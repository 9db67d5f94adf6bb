SELECT DISTINCT * REPLACE (
    if(isnan(experience_years), NULL, experience_years) AS experience_years,
    if(isnan(fatigue_score), NULL, fatigue_score) AS fatigue_score
)
FROM driver_updates
