WITH RECURSIVE subtree (top_id, category_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT top_id, child.category_id
    FROM subtree JOIN categories child ON child.parent_id = subtree.category_id
), sold AS (
    SELECT product_id, quantity * unit_cents AS cents
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled'
)
SELECT top_id AS category_id,
       count(DISTINCT subtree.category_id) AS n_categories,
       count(DISTINCT product_id) AS n_products,
       coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM subtree LEFT JOIN products USING (category_id) LEFT JOIN sold USING (product_id)
GROUP BY top_id
