-- uses: trip_outcomes, vehicle_rows
SELECT vehicle_id, n AS trip_count, hits AS incident_trips,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS rate_lower_bound,
    fleet_rate, maintenance_score, mileage
FROM (
    SELECT vehicle_id, count(*) AS n, count(*) FILTER (hit) AS hits, hits / n AS p,
        sum(hits) OVER () / sum(n) OVER () AS fleet_rate, 1.96::DOUBLE AS z
    FROM trip_outcomes
    GROUP BY vehicle_id
)
LEFT JOIN (
    SELECT vehicle_id, min(maintenance_score) AS maintenance_score, max(mileage) AS mileage
    FROM vehicle_rows
    GROUP BY vehicle_id
) USING (vehicle_id)
WHERE vehicle_id IS NOT NULL AND hits > 0 AND rate_lower_bound > fleet_rate
