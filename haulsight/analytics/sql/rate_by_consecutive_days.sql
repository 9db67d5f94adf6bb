-- uses: working_days
WITH runs AS (
    SELECT *, trip_date - row_number() OVER (PARTITION BY driver_id ORDER BY trip_date)::INT AS run
    FROM working_days
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id, run ORDER BY trip_date) AS place FROM runs
)
SELECT least(place, 7)::INT AS day_in_run, count(*) AS driver_days,
    sum(n)::BIGINT AS trip_count, sum(hits)::BIGINT AS incident_trips,
    incident_trips / trip_count AS incident_rate
FROM placed
GROUP BY day_in_run
