WITH runs AS (
    SELECT device_id,
           event_type AS step_1, event_time AS time_1,
           lead(event_type) OVER history AS step_2, lead(event_time) OVER history AS time_2,
           lead(event_type, 2) OVER history AS step_3, lead(event_time, 2) OVER history AS time_3
    FROM (SELECT DISTINCT event_id, device_id, event_time, event_type FROM shop_events)
    WHERE event_type IS NOT NULL
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
)
SELECT step_1, step_2, step_3,
       count(*) AS n_occurrences,
       count(DISTINCT device_id) AS n_devices,
       count(*) / sum(count(*)) OVER (PARTITION BY step_1, step_2) AS next_share
FROM runs
WHERE time_2 <= time_1 + INTERVAL 30 MINUTE AND time_3 <= time_2 + INTERVAL 30 MINUTE
GROUP BY step_1, step_2, step_3
