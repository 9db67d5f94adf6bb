-- uses: trip_rows
WITH fitted AS (
    SELECT *, ln(distance_km) AS x, ln(duration_min) AS y,
        regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x AS line
    FROM trip_rows
    WHERE distance_km > 0 AND distance_km <= 2000 AND duration_min BETWEEN 1 AND 1440
    QUALIFY min(x) OVER () < max(x) OVER ()
), scaled AS (
    SELECT *, sqrt(avg((y - line) ** 2) OVER ()) AS spread FROM fitted
)
SELECT trip_id, driver_id, distance_km, duration_min,
    exp(line) AS expected_min,
    (y - line) / spread AS z_score,
    if(y < line, 'too_fast', 'too_slow') AS kind
FROM scaled
WHERE spread >= 1e-9 AND abs(z_score) > 4
