WITH flagged AS (
    SELECT *,
           coalesce(event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE, true)
               AS is_start
    FROM (SELECT DISTINCT * EXCLUDE (client, experiments, props) FROM shop_events)
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (is_start) OVER (PARTITION BY device_id ORDER BY event_time, event_id)
               AS session_no
    FROM flagged
)
SELECT device_id, session_no,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       count(*) AS n_events,
       count(DISTINCT product_id) AS n_products,
       first(url ORDER BY event_time, event_id) AS entry_url,
       last(account_id ORDER BY event_time, event_id) FILTER (account_id IS NOT NULL) AS account_id,
       count(*) FILTER (event_type = 'purchase') > 0 AS has_purchase
FROM numbered
GROUP BY device_id, session_no
