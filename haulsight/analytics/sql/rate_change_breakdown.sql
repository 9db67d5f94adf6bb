-- uses: analytical
WITH cells AS (
    SELECT make_date(year, month, 1) AS month_start,
        (weather_condition, road_type, time_of_day) AS cell,
        avg(had_incident) AS rate,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM analytical
    WHERE trip_date IS NOT NULL
    GROUP BY month_start, cell
), paired AS (
    SELECT month_start,
        coalesce(a.share, 0) AS share_0, coalesce(a.rate, b.rate) AS rate_0,
        coalesce(b.share, 0) AS share_1, coalesce(b.rate, a.rate) AS rate_1
    FROM (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM cells) a
    FULL JOIN cells b USING (month_start, cell)
)
SELECT month_start,
    sum(share_0 * rate_0) AS previous_rate,
    sum(share_1 * rate_1) AS incident_rate,
    sum((share_1 - share_0) * (rate_0 + rate_1) / 2) AS mix_effect,
    sum((rate_1 - rate_0) * (share_0 + share_1) / 2) AS rate_effect
FROM paired
GROUP BY month_start
HAVING sum(share_0) > 0 AND sum(share_1) > 0
