WITH span AS (
    SELECT coalesce(min(placed_at)::DATE, '1970-01-01') AS first_day,
           coalesce(max(placed_at)::DATE, '1970-01-01') + 1 AS end_day
    FROM purchases
    WHERE status <> 'cancelled'
), closes AS (
    SELECT product_id, price_day::DATE AS price_day, price_cents
    FROM price_changes
    JOIN (SELECT unnest(range(first_day, end_day, INTERVAL 1 DAY)) FROM span) days(price_day)
      ON valid_from < price_day + INTERVAL 1 DAY
    QUALIFY row_number()
        OVER (PARTITION BY product_id, price_day ORDER BY valid_from DESC, price_id DESC) = 1
), sold AS (
    SELECT product_id, placed_at::DATE AS price_day, sum(quantity) AS units
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled'
    GROUP BY ALL
), days AS (
    SELECT product_id, coalesce(units, 0) AS day_units, avg(day_units) OVER product AS mean_units,
           ln(price_cents) - avg(ln(price_cents)) OVER product AS markup
    FROM closes LEFT JOIN sold USING (product_id, price_day)
    WHERE price_cents > 0
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY min(price_cents) OVER product < max(price_cents) OVER product
)
SELECT category_id, count(DISTINCT product_id) AS n_products, sum(day_units)::BIGINT AS units,
       sum((day_units - mean_units) * markup)
           / nullif(sum(mean_units * markup * markup), 0) AS elasticity
FROM days JOIN products USING (product_id)
GROUP BY category_id
