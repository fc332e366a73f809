WITH timely AS (
    SELECT DISTINCT * EXCLUDE (url, client, experiments, props)
    FROM shop_events
    WHERE event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 10 MINUTE
), windowed AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM timely
    WHERE event_type IN ('product_view', 'add_to_cart')
)
SELECT window_start, category_id,
       count(*) FILTER (event_type = 'product_view') AS n_views,
       count(*) FILTER (event_type = 'add_to_cart') AS n_adds
FROM windowed LEFT JOIN products USING (product_id)
GROUP BY ALL
