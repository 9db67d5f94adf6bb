-- uses: analytical
WITH months AS (
    SELECT year, month, count(*) AS row_count, count(incident_type) AS incident_rows,
        avg(had_incident) AS incident_rate,
        coalesce(sum(damage_cost_usd) FILTER (had_incident = 1), 0) AS damage_cost,
        year * 12 + month AS serial
    FROM analytical
    WHERE trip_date IS NOT NULL
    GROUP BY year, month
)
SELECT * EXCLUDE (serial),
    (SELECT incident_rate FROM months e WHERE e.serial = m.serial - 1) AS previous_month_rate,
    (SELECT incident_rate FROM months e WHERE e.serial = m.serial - 12) AS previous_year_rate,
    (
        SELECT sum(incident_rows) / sum(row_count) FROM months e
        WHERE e.serial BETWEEN m.serial - 2 AND m.serial
    ) AS rolling_rate,
    (SELECT sum(damage_cost) FROM months e WHERE e.year = m.year AND e.month <= m.month)
        AS year_to_date_cost
FROM months m
