WITH moves AS (
    SELECT *, count(*) FILTER (kind = 'count') OVER shelf AS n_counts
    FROM (SELECT DISTINCT * FROM stock_moves WHERE kind IN ('receipt', 'pick', 'count'))
    WINDOW shelf AS (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id)
), levels AS (
    SELECT *, sum(if(kind = 'pick', -units::BIGINT, units)) OVER since_count > 0 AS in_stock
    FROM moves
    WINDOW since_count AS (PARTITION BY warehouse, product_id, n_counts ORDER BY moved_at, move_id)
)
SELECT move_id, warehouse, product_id, moved_at AS ran_out_at,
       min(moved_at) FILTER (in_stock)
           OVER (shelf ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS restocked_at
FROM levels
WINDOW shelf AS (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id)
QUALIFY lag(in_stock) OVER shelf AND NOT in_stock
