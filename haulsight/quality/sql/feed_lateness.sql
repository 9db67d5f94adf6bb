WITH messages AS (
    SELECT 'trip_feed' AS feed, message_id, recorded_at FROM trip_feed
    UNION SELECT 'incident_feed', message_id, recorded_at FROM incident_feed
    UNION SELECT 'driver_updates', message_id, recorded_at FROM driver_updates
), receipts AS (
    SELECT 'trip_feed' AS feed, * FROM trip_feed_arrivals
    UNION SELECT 'incident_feed', * FROM incident_feed_arrivals
    UNION SELECT 'driver_updates', * FROM driver_updates_arrivals
), times AS (
    SELECT feed, message_id, epoch_us(recorded_at) AS recorded, count(arrived_at) AS arrivals,
        min(epoch_us(arrived_at)) AS earliest, max(epoch_us(arrived_at)) AS latest
    FROM messages LEFT JOIN receipts USING (feed, message_id)
    GROUP BY ALL
), spans AS (
    SELECT feed, 'delay' AS measure, earliest - recorded AS span FROM times WHERE arrivals > 0
    UNION ALL
    SELECT feed, 'disorder', max(recorded) OVER (PARTITION BY feed ORDER BY earliest) - recorded
    FROM times WHERE arrivals > 0
    UNION ALL
    SELECT feed, 'resend', latest - earliest FROM times WHERE arrivals > 1
), sorted AS (
    SELECT feed, measure, count(*) AS n, list(floor(span / 1e6)::BIGINT ORDER BY span) AS seconds
    FROM spans GROUP BY ALL
)
SELECT feed, measure, coalesce(n, 0) AS messages,
    (SELECT count(*) FROM times t WHERE t.feed = f.feed AND arrivals = 0) AS untimed,
    seconds[(n * 50 + 99) // 100] AS p50,
    seconds[(n * 95 + 99) // 100] AS p95,
    seconds[(n * 99 + 99) // 100] AS p99,
    seconds[n] AS max_seconds
FROM unnest(['trip_feed', 'incident_feed', 'driver_updates']) f(feed)
CROSS JOIN unnest(['delay', 'disorder', 'resend']) m(measure)
LEFT JOIN sorted USING (feed, measure)
