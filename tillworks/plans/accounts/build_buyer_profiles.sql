WITH bought AS (
    FROM purchases WHERE account_id IS NOT NULL AND status <> 'cancelled'
), cutoffs AS (
    SELECT DISTINCT date_trunc('week', placed_at)::DATE + 7 AS as_of FROM bought
), buyers AS (
    SELECT as_of, account_id, count(*) AS n_purchases,
           (as_of - max(placed_at)::DATE)::INT AS recency_days,
           sum(if(placed_at >= as_of - 28, total_cents, 0))::BIGINT AS spend_28d_cents
    FROM cutoffs JOIN bought ON placed_at < as_of
    GROUP BY as_of, account_id
), refunds AS (
    SELECT as_of, account_id, sum(amount_cents)::BIGINT AS cents
    FROM (FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
    JOIN bought USING (purchase_id)
    JOIN cutoffs ON paid_at >= as_of - 28 AND greatest(paid_at, received_at, placed_at) < as_of
    WHERE kind = 'refund'
    GROUP BY ALL
), seen AS (
    SELECT DISTINCT as_of, account_id, event_id, event_time, event_type, product_id
    FROM shop_events
    JOIN cutoffs ON event_time >= as_of - 28 AND greatest(event_time, received_at) < as_of
), active AS (
    SELECT as_of, account_id, count(DISTINCT event_time::DATE) AS n_days FROM seen GROUP BY ALL
), favourite AS (
    SELECT as_of, account_id, category_id
    FROM seen JOIN products USING (product_id)
    WHERE event_type = 'product_view' AND category_id IS NOT NULL
    GROUP BY as_of, account_id, category_id
    QUALIFY row_number() OVER (PARTITION BY as_of, account_id ORDER BY count(*) DESC, category_id) = 1
)
SELECT buyers.*, coalesce(cents, 0) AS refunds_28d_cents, coalesce(n_days, 0) AS active_days_28d,
       category_id AS top_category_id
FROM buyers
LEFT JOIN refunds USING (as_of, account_id)
LEFT JOIN active USING (as_of, account_id)
LEFT JOIN favourite USING (as_of, account_id)
