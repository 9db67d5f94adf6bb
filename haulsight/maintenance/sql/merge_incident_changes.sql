-- uses: incident_reports, latest_incidents
WITH standing AS (SELECT * EXCLUDE (withdrawn) FROM latest_incidents WHERE withdrawn IS NOT TRUE)
SELECT *, 'kept' AS origin FROM incident_reports ANTI JOIN latest_incidents USING (incident_id)
UNION ALL
SELECT *, 'updated' FROM standing SEMI JOIN incident_reports USING (incident_id)
UNION ALL
SELECT *, 'inserted' FROM standing ANTI JOIN incident_reports USING (incident_id)
