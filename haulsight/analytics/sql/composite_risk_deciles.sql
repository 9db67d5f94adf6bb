-- uses: analytical
-- 27720 is divisible by every count of scores, so `merit` orders the means exactly.
WITH rounded AS (
    SELECT had_incident,
        [round_even(score * 100, 0)::HUGEINT FOR score IN scores IF isfinite(score)] AS hundredths,
        list_sum(hundredths) * (27720 // len(hundredths)) AS merit
    FROM (SELECT had_incident, [UNPACK(COLUMNS('^risk_')::DOUBLE)] AS scores FROM analytical)
), placed AS (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY merit DESC) - 1) // count(*) OVER () AS tenth
    FROM rounded
)
SELECT tenth::INT AS decile,
    min(merit) / 2772000 AS min_composite,
    max(merit) / 2772000 AS max_composite,
    count(*) AS row_count,
    sum(had_incident)::BIGINT AS incident_rows,
    avg(had_incident) AS incident_rate,
    sum(incident_rows) OVER (ORDER BY tenth) / nullif(sum(incident_rows) OVER (), 0)
        AS captured_share
FROM placed
GROUP BY tenth
