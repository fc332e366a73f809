WITH daily AS (
    SELECT product_id, placed_at::DATE AS sale_day,
           sum(quantity * unit_cents)::BIGINT AS revenue_cents
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND status <> 'cancelled'
    GROUP BY ALL
)
SELECT a.*,
       sum(if(a.sale_day - b.sale_day < 7, b.revenue_cents, 0))::BIGINT AS revenue_7d_cents,
       sum(b.revenue_cents)::BIGINT AS revenue_to_date_cents,
       sum(if(a.sale_day - b.sale_day = 7, b.revenue_cents, 0))::BIGINT AS week_earlier_cents
FROM daily a JOIN daily b ON a.product_id = b.product_id AND b.sale_day <= a.sale_day
GROUP BY ALL
