WITH moves AS (
    SELECT *, max(moved_at::DATE) OVER () - moved_at::DATE AS age,
           count(*) FILTER (kind = 'count') OVER (
               PARTITION BY warehouse, product_id ORDER BY moved_at, move_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_counts
    FROM (SELECT DISTINCT * FROM stock_moves WHERE kind IN ('receipt', 'pick', 'count'))
), shelves AS (
    SELECT warehouse, product_id,
           greatest(sum(if(later_counts > 0, 0, if(kind = 'pick', -1, 1) * units::BIGINT)), 0)::BIGINT
               AS on_hand,
           sum(if(kind = 'pick' AND units > 0 AND age < 28, units, 0))::BIGINT AS target_units,
           greatest(on_hand - target_units, 0) AS spare, greatest(target_units - on_hand, 0) AS need
    FROM moves
    GROUP BY warehouse, product_id
), queued AS (
    SELECT *, least(sum(spare) OVER product, sum(need) OVER product) AS moved,
           sum(spare) OVER (product ORDER BY spare DESC, warehouse) AS given,
           sum(need) OVER (product ORDER BY need DESC, warehouse) AS asked
    FROM shelves
    WINDOW product AS (PARTITION BY product_id)
)
SELECT warehouse, product_id, on_hand, target_units,
       (least(given, moved) - least(given - spare, moved))::BIGINT AS units_out,
       (least(asked, moved) - least(asked - need, moved))::BIGINT AS units_in,
       need - units_in AS buy_units
FROM queued
