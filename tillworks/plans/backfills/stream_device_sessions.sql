WITH timely AS (
    SELECT DISTINCT * EXCLUDE (url, client, experiments, props)
    FROM shop_events
    WHERE event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 10 MINUTE
), flagged AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE AS is_start
    FROM timely
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_start) OVER (PARTITION BY device_id ORDER BY event_time, event_id)
               AS session_no
    FROM flagged
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_events, count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered
GROUP BY device_id, session_no
