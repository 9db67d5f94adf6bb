-- uses: trips, drivers, vehicles, environment, incidents, ranked_risk_factors, validation_gate
SELECT *,
    (SELECT count(*) FROM analytical) AS analytical_rows,
    (SELECT count(incident_type) FROM analytical) AS incident_rows,
    (SELECT failed FROM validation_gate) AS checks_failed
FROM ranked_risk_factors
