WITH numbered AS (
    SELECT *,
           sum(units) OVER (PARTITION BY warehouse, product_id, kind ORDER BY moved_at, move_id)
               AS last_unit
    FROM (SELECT DISTINCT * FROM stock_moves WHERE units > 0)
), shared AS (
    SELECT p.move_id AS pick_id, r.move_id AS receipt_id, r.unit_cost_cents,
           (least(p.last_unit, r.last_unit)
            - greatest(p.last_unit - p.units, r.last_unit - r.units))::BIGINT
               AS n_shared
    FROM numbered p JOIN numbered r USING (warehouse, product_id)
    WHERE p.kind = 'pick' AND r.kind = 'receipt' AND n_shared > 0
)
SELECT pick_id, receipt_id, n_shared AS units, n_shared * unit_cost_cents AS cost_cents FROM shared
UNION ALL
SELECT move_id, NULL, (units - coalesce(sum(n_shared), 0))::BIGINT AS missing, NULL
FROM numbered LEFT JOIN shared ON move_id = pick_id
WHERE kind = 'pick'
GROUP BY move_id, units
HAVING missing > 0
