WITH active AS (
    SELECT DISTINCT device_id, event_time::DATE AS active_day,
           min(event_time::DATE) OVER (PARTITION BY device_id) AS first_day
    FROM shop_events
)
SELECT event_day,
       count(DISTINCT device_id) FILTER (active_day = event_day) AS active_1d,
       count(DISTINCT device_id) FILTER (active_day >= event_day - 6) AS active_7d,
       count(DISTINCT device_id) AS active_28d,
       count(DISTINCT device_id) FILTER (first_day = event_day) AS new_devices
FROM (SELECT DISTINCT active_day AS event_day FROM active)
JOIN active ON active_day BETWEEN event_day - 27 AND event_day
GROUP BY event_day
