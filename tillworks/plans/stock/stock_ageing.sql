WITH moves AS (
    SELECT *,
           sum(if(kind = 'receipt', units, 0)) OVER (shelf ORDER BY moved_at, move_id) AS received,
           sum(if(kind = 'pick', units, 0)) OVER shelf AS picked
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units > 0)
    WINDOW shelf AS (PARTITION BY warehouse, product_id)
), lots AS (
    SELECT warehouse, moved_at, unit_cost_cents, least(units, received - picked) AS left_over
    FROM moves
    WHERE kind = 'receipt' AND received > picked
)
SELECT warehouse, date_trunc('week', moved_at)::DATE AS received_week, count(*) AS n_lots,
       sum(left_over)::BIGINT AS units,
       sum(left_over * coalesce(unit_cost_cents, 0))::BIGINT AS cost_cents,
       sum(if(unit_cost_cents IS NULL, left_over, 0))::BIGINT AS uncosted_units
FROM lots
GROUP BY ALL
