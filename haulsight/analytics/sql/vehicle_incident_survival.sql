-- uses: trip_outcomes
WITH dates AS (
    SELECT vehicle_id, trip_date, bool_or(hit) AS any_hit,
        max(trip_date) OVER (PARTITION BY vehicle_id) AS last_date
    FROM trip_outcomes
    WHERE trip_date IS NOT NULL
    GROUP BY vehicle_id, trip_date
), spells AS (
    SELECT vehicle_type,
        lead(trip_date) OVER (PARTITION BY vehicle_id ORDER BY trip_date) AS next_date,
        (coalesce(next_date, last_date) - trip_date)::INT AS days
    FROM dates
    JOIN (SELECT vehicle_id, min(vehicle_type) AS vehicle_type FROM vehicles GROUP BY vehicle_id)
        USING (vehicle_id)
    WHERE any_hit AND vehicle_type IS NOT NULL
), steps AS (
    SELECT vehicle_type, days,
        (SELECT count(*) FROM spells o WHERE o.vehicle_type = s.vehicle_type AND o.days >= s.days)
            AS at_risk,
        count(*) AS events
    FROM spells s
    WHERE next_date IS NOT NULL
    GROUP BY vehicle_type, days
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY vehicle_type ORDER BY days) AS survival
FROM steps
