SELECT event_id, event_time::DATE AS event_day, device_id, event_type, client.platform AS platform,
       count(*) AS copies,
       CASE
           WHEN coalesce(event_type, '') NOT IN (
               'page_view', 'search', 'product_view', 'add_to_cart', 'remove_from_cart',
               'checkout', 'purchase', 'error'
           ) THEN 'bad_type'
           WHEN event_time > received_at + INTERVAL 10 MINUTE
             OR event_time < received_at - INTERVAL 30 DAY THEN 'bad_clock'
           WHEN event_type IN ('product_view', 'add_to_cart', 'remove_from_cart')
            AND product_id IS NULL THEN 'no_product'
           ELSE 'accepted'
       END AS outcome
FROM shop_events
GROUP BY ALL
