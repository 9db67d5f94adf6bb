-- uses: trip_messages
SELECT date_trunc('hour', recorded_at) - to_hours(back) AS window_start,
    window_start + INTERVAL 6 HOUR AS window_end,
    region,
    count(*) AS messages,
    count(*) FILTER (speed_violation) AS violations,
    avg(speed_violation::INT) AS violation_rate
FROM (SELECT *, unnest(range(6)) AS back FROM trip_messages)
JOIN (SELECT driver_id, min(region) AS region FROM drivers GROUP BY ALL) USING (driver_id)
WHERE region IS NOT NULL
GROUP BY window_start, region
