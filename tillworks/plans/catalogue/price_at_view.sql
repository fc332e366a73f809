SELECT event_id, v.product_id, event_time, price_id, valid_from, price_cents
FROM shop_events v
LEFT JOIN price_changes p ON v.product_id = p.product_id AND valid_from <= event_time
WHERE event_type = 'product_view'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, price_id DESC) = 1
