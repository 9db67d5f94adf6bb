-- uses: trip_outcomes
SELECT driver_id, trip_date, count(*) AS n, count(*) FILTER (hit) AS hits,
    count(*) FILTER (speed_violation) AS violations,
    sum(duration_min) FILTER (duration_min BETWEEN 1 AND 1440) AS minutes
FROM trip_outcomes
WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY driver_id, trip_date
