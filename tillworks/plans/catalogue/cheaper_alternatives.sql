WITH latest AS (
    SELECT * FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, price_id DESC) = 1
), priced AS (
    SELECT product_id, category_id, price_cents
    FROM products JOIN latest USING (product_id)
    WHERE category_id IS NOT NULL AND price_cents > 0
)
SELECT a.*,
       count(b.product_id) AS n_alternatives,
       first(b.product_id ORDER BY b.price_cents DESC, b.product_id) AS closest_id,
       max(b.price_cents) AS closest_cents
FROM priced a
LEFT JOIN priced b
    ON a.category_id = b.category_id
   AND b.price_cents < a.price_cents
   AND 5 * b.price_cents >= 4 * a.price_cents
GROUP BY ALL
