WITH numbered AS (
    SELECT *,
           sum(units) OVER (PARTITION BY warehouse, product_id, kind ORDER BY moved_at, move_id)
               AS last_unit,
           sum(if(kind = 'pick', units, 0)) OVER (PARTITION BY warehouse, product_id) AS n_picked
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units > 0 AND kind IN ('receipt', 'pick'))
), drawn AS (
    SELECT *, if(kind = 'receipt' AND unit_cost_cents IS NOT NULL,
                 least(last_unit, n_picked) - least(last_unit - units, n_picked), 0) AS n_costed
    FROM numbered
), parts AS (
    SELECT product_id, 0 AS sold, 0 AS revenue, if(kind = 'pick', units, 0) AS picked, n_costed,
           n_costed * coalesce(unit_cost_cents, 0) AS cost
    FROM drawn
    WHERE n_picked > 0
    UNION ALL
    SELECT product_id, quantity, quantity * unit_cents, 0, 0, 0
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled' AND product_id IS NOT NULL
)
SELECT product_id, sum(sold)::BIGINT AS sold_units, sum(revenue)::BIGINT AS revenue_cents,
       sum(picked)::BIGINT AS picked_units, sum(picked - n_costed)::BIGINT AS uncosted_units,
       sum(cost)::BIGINT AS cost_cents, revenue_cents - cost_cents AS margin_cents,
       margin_cents / nullif(revenue_cents, 0) AS margin_rate
FROM parts
GROUP BY product_id
