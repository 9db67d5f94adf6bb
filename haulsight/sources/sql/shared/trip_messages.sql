SELECT DISTINCT * REPLACE (
    if(isnan(distance_km), NULL, distance_km) AS distance_km,
    if(isnan(route_risk_rating), NULL, route_risk_rating) AS route_risk_rating
)
FROM trip_feed
