SELECT date_trunc('hour', ts) AS hour_start, event_type,
       count(*) AS n_events,
       count(DISTINCT user_id) AS n_users,
       sum(value) FILTER (isfinite(value)) AS total_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
