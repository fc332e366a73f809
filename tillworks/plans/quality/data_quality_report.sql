WITH rules (rule_name, n_checked, n_failed) AS (
    SELECT 'event_repeated', count(*), count(*) - count(DISTINCT event_id) FROM shop_events
    UNION ALL
    SELECT 'event_unknown_product', count(*), count(e.product_id) - count(p.product_id)
    FROM shop_events e LEFT JOIN products p ON e.product_id = p.product_id
    UNION ALL
    SELECT 'line_without_purchase', count(*), count(*) - count(p.purchase_id)
    FROM purchase_lines l LEFT JOIN purchases p ON l.purchase_id = p.purchase_id
    UNION ALL
    SELECT 'line_bad_quantity', count(*), count(*) FILTER (quantity <= 0) FROM purchase_lines
    UNION ALL
    SELECT 'purchase_total_mismatch', count(*), count(*) FILTER (total_cents <> coalesce(cents, 0))
    FROM purchases
    LEFT JOIN (SELECT purchase_id, sum(quantity * unit_cents) AS cents
          FROM purchase_lines GROUP BY 1)
        USING (purchase_id)
    UNION ALL
    SELECT 'product_unknown_category', count(*), count(*) - count(c.category_id)
    FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
    UNION ALL
    SELECT 'promotion_empty', count(*), count(*) FILTER (ends_at <= starts_at) FROM promotions
)
SELECT *, n_failed * 100 <= n_checked AS passed FROM rules
