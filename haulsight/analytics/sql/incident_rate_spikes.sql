-- uses: analytical
WITH days AS (
    SELECT region, trip_date, count(DISTINCT trip_id) AS trip_count,
        count(DISTINCT trip_id) FILTER (had_incident = 1) AS incident_trips,
        incident_trips / trip_count AS incident_rate
    FROM analytical
    WHERE trip_id IS NOT NULL
    GROUP BY region, trip_date
), compared AS (
    SELECT d.*, sum(e.incident_trips) / sum(e.trip_count) AS usual_rate,
        sum(e.trip_count)::BIGINT AS usual_trips
    FROM days d
    JOIN days e ON e.region = d.region AND d.trip_date - e.trip_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
    2 * (asin(sqrt(incident_rate)) - asin(sqrt(usual_rate)))
        / sqrt(1 / trip_count + 1 / usual_trips) AS z_score
FROM compared
WHERE z_score > 3
