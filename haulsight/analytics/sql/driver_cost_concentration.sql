-- uses: analytical
WITH totals AS (
    SELECT driver_id, count(*) AS incident_rows,
        sum(round_even(damage_cost_usd * 100, 0)::BIGINT) AS cents
    FROM analytical
    WHERE had_incident = 1 AND driver_id IS NOT NULL AND damage_cost_usd BETWEEN 0 AND 200000
    GROUP BY driver_id
)
SELECT driver_id, incident_rows,
    (cents::BIGINT * 0.01)::DECIMAL(20, 2) AS damage_cost,
    row_number() OVER costliest AS position,
    ((sum(cents) OVER costliest)::BIGINT * 0.01)::DECIMAL(20, 2) AS cumulative_cost,
    sum(cents) OVER costliest / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM totals
WINDOW costliest AS (ORDER BY cents DESC, driver_id)
