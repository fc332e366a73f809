WITH revenue AS (
    SELECT product_id, sum(quantity * unit_cents)::BIGINT AS revenue_cents
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled' AND product_id IS NOT NULL
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS place,
           (sum(revenue_cents) OVER best_first)::BIGINT AS cumulative_cents,
           sum(revenue_cents) OVER () AS total
    FROM revenue
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN 100 * (cumulative_cents - revenue_cents) < 80 * total THEN 'A'
            WHEN 100 * (cumulative_cents - revenue_cents) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
