-- uses: driver_messages
WITH states AS (
    SELECT *, (driver_age, experience_years, fatigue_score, license_class, region) AS state
    FROM driver_messages
    WHERE driver_id IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY driver_id, recorded_at)
), openers AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY driver_id ORDER BY recorded_at)
)
SELECT driver_id,
    (row_number() OVER in_time)::INT AS version,
    recorded_at AS valid_from,
    lead(recorded_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current,
    driver_age, experience_years, fatigue_score, license_class, region
FROM openers
WINDOW in_time AS (PARTITION BY driver_id ORDER BY recorded_at)
