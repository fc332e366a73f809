WITH spans AS (
    SELECT event_time AS since,
           least(event_time + INTERVAL 30 MINUTE,
                 lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time)) AS until
    FROM shop_events
), changes (instant, change) AS (
    SELECT since, 1 FROM spans
    UNION ALL SELECT until, -1 FROM spans
    UNION ALL SELECT until::DATE::TIMESTAMP, 0 FROM spans
), levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS n_active
    FROM changes
    GROUP BY instant
)
SELECT instant::DATE AS active_day, n_active AS peak_sessions, instant AS peak_at
FROM levels
WHERE n_active > 0
QUALIFY row_number() OVER (PARTITION BY active_day ORDER BY n_active DESC, instant) = 1
