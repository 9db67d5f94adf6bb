-- uses: risk_factor_summary
-- One row per analytical row and ordered pair of its non-null scores and incident flag.
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS row_no, had_incident AS outcome, COLUMNS(*)::DOUBLE
        FROM risk_factor_summary
    ) ON COLUMNS(* EXCLUDE (row_no, outcome)) INTO NAME name VALUE value
)
SELECT a.name AS name_a, b.name AS name_b, a.value AS x, b.value AS y, a.outcome
FROM cells a JOIN cells b USING (row_no)
