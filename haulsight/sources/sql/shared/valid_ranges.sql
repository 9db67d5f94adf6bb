SELECT * FROM (VALUES
    ('trips', 'distance_km', 0, 2000),
    ('trips', 'duration_min', 1, 1440),
    ('trips', 'route_risk_rating', 0, 10),
    ('drivers', 'driver_age', 16, 80),
    ('drivers', 'experience_years', 0, 60),
    ('drivers', 'fatigue_score', 0, 10),
    ('vehicles', 'vehicle_age', 0, 30),
    ('vehicles', 'maintenance_score', 0, 10),
    ('vehicles', 'mileage', 0, 500000),
    ('environment', 'visibility_score', 0, 10),
    ('incidents', 'damage_cost_usd', 0, 200000)
) AS bounds(source, column_name, low, high)
