-- uses: analytical
WITH described AS (
    SELECT had_incident,
        'cargo_weight_compliance=' || cargo_weight_compliance AS a,
        'license_class=' || license_class AS b,
        'region=' || region AS c,
        'road_condition=' || road_condition AS d,
        'road_type=' || road_type AS e,
        'speed_violation=' || speed_violation AS f,
        'time_of_day=' || time_of_day AS g,
        'vehicle_type=' || vehicle_type AS h,
        'weather_condition=' || weather_condition AS i
    FROM analytical
)
SELECT concat_ws(' & ', a, b, c, d, e, f, g, h, i) AS conditions,
    list_count([a, b, c, d, e, f, g, h, i])::INT AS condition_count,
    count(*) AS row_count,
    sum(had_incident)::BIGINT AS incident_rows,
    avg(had_incident) / (SELECT avg(had_incident) FROM described) AS lift
FROM described
GROUP BY CUBE (a, b, c, d, e, f, g, h, i)
HAVING condition_count > 0
    AND condition_count + bit_count(grouping(a, b, c, d, e, f, g, h, i)) = 9
    AND incident_rows > 0
    AND incident_rows * 50 >= (SELECT sum(had_incident) FROM described)
