-- uses: trip_rows
WITH once AS (
    SELECT *, CASE WHEN duration_min BETWEEN 1 AND 1440 THEN duration_min END AS minutes
    FROM (SELECT DISTINCT * FROM trip_rows)
    WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL
    QUALIFY trip_id IS NULL OR row_number() OVER (
        PARTITION BY trip_id ORDER BY minutes DESC NULLS LAST, trip_date, driver_id
    ) = 1
), days AS (
    SELECT driver_id, trip_date, sum(minutes) AS minutes FROM once GROUP BY ALL
), weeks AS (
    SELECT driver_id, date_trunc('week', trip_date)::DATE AS week_start,
        coalesce(max(minutes), 0)::BIGINT AS longest_day_min,
        coalesce(sum(minutes), 0)::BIGINT AS week_min
    FROM days
    GROUP BY ALL
)
SELECT w.*, w.week_min + coalesce(earlier.week_min, 0) AS fortnight_min,
    concat_ws(',',
        CASE WHEN w.longest_day_min > 600 THEN 'day' END,
        CASE WHEN w.week_min > 3360 THEN 'week' END,
        CASE WHEN fortnight_min > 5400 THEN 'fortnight' END
    ) AS breaches
FROM weeks w
LEFT JOIN weeks earlier ON earlier.driver_id = w.driver_id AND earlier.week_start = w.week_start - 7
WHERE breaches <> ''
