SELECT event_id, promo_id, product_id, percent_off,
       row_number() OVER (PARTITION BY event_id ORDER BY percent_off DESC, promo_id) = 1 AS is_best
FROM (SELECT DISTINCT event_id, product_id, event_time
      FROM shop_events WHERE event_type = 'product_view')
JOIN promotions USING (product_id)
WHERE starts_at <= event_time AND (ends_at IS NULL OR ends_at > event_time)
