WITH compared AS (
    SELECT *,
        (
            SELECT median(rows_ingested) FROM (
                SELECT rows_ingested FROM ingestion_log e
                WHERE e.source = l.source AND e.log_id < l.log_id AND e.status <> 'SKIPPED'
                ORDER BY e.log_id DESC LIMIT 14
            )
        ) AS usual_rows,
        max(if(status = 'SUCCESS', log_id, NULL)) OVER (PARTITION BY source ORDER BY log_id)
            AS success_id
    FROM ingestion_log l
)
SELECT log_id, source, status, rows_ingested, usual_rows,
    CASE WHEN status <> 'SKIPPED' THEN rows_ingested / nullif(usual_rows, 0) END AS volume_ratio,
    count(*) FILTER (status <> 'SUCCESS') OVER (PARTITION BY source, success_id ORDER BY log_id)
        AS bad_streak,
    (SELECT ingested_at FROM ingestion_log s WHERE s.log_id = success_id) AS last_success_at
FROM compared
