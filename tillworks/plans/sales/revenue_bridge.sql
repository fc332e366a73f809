WITH monthly AS (
    SELECT product_id, date_trunc('month', placed_at)::DATE AS month_start,
           sum(quantity) AS units, sum(quantity * unit_cents) AS cents
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE quantity > 0 AND status <> 'cancelled'
    GROUP BY ALL
), carried AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
), paired AS (
    SELECT coalesce(m.product_id, c.product_id) AS product_id,
           coalesce(m.month_start, c.month_start) AS month_start,
           m.units, m.cents, c.units AS old_units, c.cents AS old_cents,
           m.units IS NOT NULL AND c.units IS NOT NULL AS steady
    FROM monthly m
    FULL JOIN carried c
        ON m.product_id IS NOT DISTINCT FROM c.product_id AND m.month_start = c.month_start
), totals AS (
    SELECT month_start, category_id,
           coalesce(sum(old_cents), 0) AS previous,
           coalesce(sum(cents), 0) AS revenue,
           coalesce(sum(old_cents) FILTER (steady), 0) AS steady_before,
           coalesce(sum(cents) FILTER (steady), 0) AS steady_after,
           coalesce(sum(old_cents) FILTER (steady) * sum(units) FILTER (steady)
                    // sum(old_units) FILTER (steady), 0) AS at_old_mix,
           coalesce(sum(old_cents * units // old_units), 0) AS at_old_prices
    FROM paired LEFT JOIN products USING (product_id)
    WHERE month_start > (SELECT min(month_start) FROM monthly)
      AND month_start <= (SELECT max(month_start) FROM monthly)
    GROUP BY month_start, category_id
)
SELECT month_start, category_id,
       previous::BIGINT AS previous_cents,
       (revenue - steady_after)::BIGINT AS gained_cents,
       (steady_before - previous)::BIGINT AS lost_cents,
       (at_old_mix - steady_before)::BIGINT AS volume_cents,
       (at_old_prices - at_old_mix)::BIGINT AS mix_cents,
       (steady_after - at_old_prices)::BIGINT AS price_cents,
       revenue::BIGINT AS revenue_cents
FROM totals
