SELECT * FROM (VALUES
    ('risk_driver_age', 'Driver Age'),
    ('risk_experience', 'Driver Experience'),
    ('risk_fatigue', 'Fatigue Score'),
    ('risk_vehicle_age', 'Vehicle Age'),
    ('risk_maintenance', 'Maintenance'),
    ('risk_cargo', 'Cargo Compliance'),
    ('risk_weather', 'Weather Condition'),
    ('risk_road_type', 'Road Type'),
    ('risk_visibility', 'Visibility'),
    ('risk_speed', 'Speed Violation'),
    ('risk_route', 'Route Risk Rating'),
    ('risk_time_of_day', 'Time of Day')
) AS labels(risk_column, risk_label)
