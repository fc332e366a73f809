WITH sold AS (
    SELECT purchase_id, product_id, quantity AS units
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE status <> 'cancelled'
), picked AS (
    SELECT purchase_id, product_id, units
    FROM (SELECT DISTINCT * FROM stock_moves WHERE kind = 'pick')
)
SELECT 'matched' AS outcome, * FROM (FROM sold INTERSECT ALL FROM picked)
UNION ALL
SELECT 'not_picked', * FROM (FROM sold EXCEPT ALL FROM picked)
UNION ALL
SELECT 'not_sold', * FROM (FROM picked EXCEPT ALL FROM sold)
