WITH weekly AS (
    SELECT date_trunc('week', placed_at)::DATE AS week_start, category_id, product_id,
           sum(quantity)::BIGINT AS units, sum(quantity * unit_cents)::BIGINT AS revenue_cents
    FROM purchase_lines JOIN purchases USING (purchase_id) JOIN products USING (product_id)
    WHERE quantity > 0 AND status <> 'cancelled'
    GROUP BY ALL
)
SELECT week_start, category_id,
       (row_number() OVER (PARTITION BY week_start, category_id
                           ORDER BY revenue_cents DESC, product_id))::INT
           AS place,
       product_id, units, revenue_cents
FROM weekly
QUALIFY place <= 3
