WITH moves AS (
    SELECT *,
           count(*) FILTER (kind = 'count')
               OVER (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id) AS counts_so_far
    FROM (SELECT DISTINCT * FROM stock_moves WHERE kind IN ('receipt', 'pick', 'count'))
), levels AS (
    SELECT *,
           (sum(if(kind = 'pick', -1, 1) * units::BIGINT)
               OVER (PARTITION BY warehouse, product_id, counts_so_far
                     ORDER BY moved_at, move_id))::BIGINT
               AS balance
    FROM moves
)
SELECT move_id, warehouse, product_id, balance,
       CASE WHEN kind = 'count'
            THEN units - lag(balance, 1, 0)
                OVER (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id)
       END AS count_gap
FROM levels
