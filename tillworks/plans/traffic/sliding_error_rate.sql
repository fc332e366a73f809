WITH windowed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM events
    WHERE ts IS NOT NULL
)
SELECT window_start,
       count(*) AS n_events,
       count(*) FILTER (event_type = 'error') AS n_errors,
       count(DISTINCT user_id) FILTER (event_type = 'error') AS n_error_users,
       n_errors / n_events AS error_rate
FROM windowed
GROUP BY window_start
