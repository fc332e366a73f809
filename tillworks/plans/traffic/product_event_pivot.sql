SELECT product_id, date_trunc('week', event_time)::DATE AS week_start,
       count(DISTINCT event_id) FILTER (event_type = 'product_view') AS n_views,
       count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS n_adds,
       count(DISTINCT event_id) FILTER (event_type = 'remove_from_cart') AS n_removes,
       n_adds / nullif(n_views, 0) AS add_rate
FROM shop_events
WHERE product_id IS NOT NULL AND event_type IN ('product_view', 'add_to_cart', 'remove_from_cart')
GROUP BY 1, 2
