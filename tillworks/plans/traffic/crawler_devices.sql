WITH days AS (
    SELECT device_id, event_time::DATE AS event_day, count(DISTINCT hour(event_time)) AS n_hours,
           count(DISTINCT event_id) AS n_events,
           count(DISTINCT event_id) FILTER (event_type = 'purchase') AS n_purchases
    FROM shop_events
    GROUP BY ALL
)
SELECT device_id, min(event_day) FILTER (n_hours >= 18) AS first_flagged_day,
       count(*) FILTER (n_hours >= 18) AS n_flagged_days,
       sum(n_events)::BIGINT AS n_events, sum(n_purchases)::BIGINT AS n_purchases
FROM days
GROUP BY device_id
HAVING n_flagged_days > 0
