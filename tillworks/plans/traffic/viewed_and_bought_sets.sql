WITH viewed AS (
    SELECT account_id, product_id FROM shop_events WHERE event_type = 'product_view'
), bought AS (
    SELECT account_id, product_id
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled'
), pairs AS (
    SELECT *, 'both' AS membership FROM (FROM viewed INTERSECT FROM bought)
    UNION ALL
    SELECT *, 'viewed_only' FROM (FROM viewed EXCEPT FROM bought)
    UNION ALL
    SELECT *, 'bought_only' FROM (FROM bought EXCEPT FROM viewed)
)
SELECT * FROM pairs WHERE account_id IS NOT NULL AND product_id IS NOT NULL
