WITH timely AS (
    SELECT DISTINCT * EXCLUDE (url, client, experiments, props)
    FROM shop_events
    WHERE event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 10 MINUTE
), flagged AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 2 HOUR AS is_start
    FROM timely
    WHERE event_type = 'purchase'
       OR (event_type IN ('add_to_cart', 'remove_from_cart') AND product_id IS NOT NULL)
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER history AS visit, row_number() OVER history AS n
    FROM flagged
    WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
), left_in_cart AS (
    SELECT device_id, product_id, max(event_time) OVER whole_visit AS last_event_at
    FROM numbered
    WINDOW whole_visit AS (PARTITION BY device_id, visit)
    QUALIFY event_type = 'add_to_cart'
        AND n > max(if(event_type = 'purchase', n, 0)) OVER whole_visit
        AND n = max(n) OVER (PARTITION BY device_id, visit, product_id)
)
SELECT device_id, last_event_at, list(product_id ORDER BY product_id) AS product_ids
FROM left_in_cart
GROUP BY ALL
