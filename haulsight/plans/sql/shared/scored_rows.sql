-- Adds the twelve scores to `joined`, which the statement that includes this one defines.
SELECT *,
    CASE WHEN driver_age < 25 THEN 8 WHEN driver_age > 55 THEN 6 ELSE 3 END AS risk_driver_age,
    CASE WHEN experience_years IS NOT NULL
        THEN round_even((10 - least(greatest(experience_years, 0), 10)) * 100, 0) / 100
    END AS risk_experience,
    fatigue_score AS risk_fatigue,
    CASE WHEN vehicle_age IS NOT NULL THEN least(greatest(vehicle_age / 2, 0), 10) END
        AS risk_vehicle_age,
    round_even((10 - maintenance_score) * 100, 0) / 100 AS risk_maintenance,
    CASE WHEN cargo_weight_compliance IS FALSE THEN 8 ELSE 0 END AS risk_cargo,
    CASE weather_condition
        WHEN 'Clear' THEN 1 WHEN 'Windy' THEN 3 WHEN 'Rainy' THEN 6
        WHEN 'Foggy' THEN 7 WHEN 'Snowy' THEN 8 WHEN 'Stormy' THEN 10 ELSE 5
    END AS risk_weather,
    CASE road_type
        WHEN 'Highway' THEN 4 WHEN 'Urban' THEN 5 WHEN 'Rural' THEN 6
        WHEN 'Coastal' THEN 7 WHEN 'Mountain' THEN 9 ELSE 5
    END AS risk_road_type,
    round_even((10 - visibility_score) * 100, 0) / 100 AS risk_visibility,
    CASE WHEN speed_violation IS FALSE THEN 1 ELSE 9 END AS risk_speed,
    route_risk_rating AS risk_route,
    CASE time_of_day
        WHEN 'Morning' THEN 3 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 6 WHEN 'Night' THEN 9
        ELSE 5
    END AS risk_time_of_day
FROM joined
