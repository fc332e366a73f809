SELECT purchase_id, line_no, placed_at::DATE AS sale_day, account_id, channel, l.product_id, brand,
       c.name AS category_name, quantity, quantity * unit_cents AS revenue_cents,
       price_cents AS list_cents
FROM purchase_lines l
JOIN purchases USING (purchase_id)
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN price_changes price ON l.product_id = price.product_id AND valid_from <= placed_at
WHERE quantity > 0 AND status <> 'cancelled'
QUALIFY row_number()
    OVER (PARTITION BY purchase_id, line_no ORDER BY valid_from DESC, price_id DESC) = 1
