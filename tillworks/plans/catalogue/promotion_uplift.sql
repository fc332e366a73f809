WITH span AS (
    SELECT coalesce(min(placed_at)::DATE, '1970-01-01') AS first_day,
           coalesce(max(placed_at)::DATE, '1970-01-01') + 1 AS end_day
    FROM purchases
    WHERE status <> 'cancelled'
), offers AS (
    SELECT product_id, greatest(starts_at, first_day) AS since,
           least(ends_at, end_day) AS until
    FROM promotions, span
    WHERE since < until
), pieces AS (
    -- Between two neighbouring edges a product is either on offer throughout or not at all.
    SELECT product_id, edge, lead(edge) OVER (PARTITION BY product_id ORDER BY edge) AS next_edge
    FROM (SELECT DISTINCT product_id, unnest([since, until]) AS edge FROM offers)
), promoted AS (
    SELECT product_id, sum(epoch_us(next_edge) - epoch_us(edge)) / 86400e6 AS promoted_days
    FROM pieces
    SEMI JOIN offers ON offers.product_id = pieces.product_id AND since <= edge AND edge < until
    GROUP BY product_id
), sold AS (
    SELECT product_id, quantity,
           EXISTS (FROM offers WHERE offers.product_id = purchase_lines.product_id
                                 AND since <= placed_at AND placed_at < until) AS on_offer
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled'
)
SELECT product_id, promoted_days,
       sum(if(on_offer, quantity, 0))::BIGINT AS promoted_units,
       sum(if(NOT on_offer, quantity, 0))::BIGINT AS other_units,
       (promoted_units / promoted_days)
           * ((SELECT end_day - first_day FROM span) - promoted_days)
           / nullif(other_units, 0) AS uplift
FROM promoted LEFT JOIN sold USING (product_id)
GROUP BY product_id, promoted_days
