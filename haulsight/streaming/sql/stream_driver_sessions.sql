-- uses: trip_messages
WITH spaced AS (
    SELECT *,
        recorded_at > lag(recorded_at) OVER (PARTITION BY driver_id ORDER BY recorded_at)
            + INTERVAL 8 HOUR AS after_rest
    FROM trip_messages
    WHERE driver_id IS NOT NULL AND recorded_at::DATE - trip_date IN (0, 1)
), numbered AS (
    SELECT *,
        count(*) FILTER (after_rest) OVER (PARTITION BY driver_id ORDER BY recorded_at) AS rests
    FROM spaced
)
SELECT driver_id,
    min(recorded_at) AS first_report,
    max(recorded_at) AS last_report,
    count(*) AS messages,
    count(DISTINCT trip_id) AS trip_count,
    count(*) FILTER (speed_violation) AS violations
FROM numbered
GROUP BY driver_id, rests
