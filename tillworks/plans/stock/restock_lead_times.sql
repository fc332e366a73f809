WITH moves AS (
    SELECT *, kind = 'receipt' AND units > 0 AS is_delivery,
           count(*) FILTER (kind = 'count') OVER shelf AS n_counts
    FROM (SELECT DISTINCT * FROM stock_moves WHERE kind IN ('receipt', 'pick', 'count'))
    WINDOW shelf AS (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id)
), levels AS (
    SELECT *, sum(if(kind = 'pick', -units::BIGINT, units)) OVER since_count <= 5 AS is_low
    FROM moves
    WINDOW since_count AS (PARTITION BY warehouse, product_id, n_counts ORDER BY moved_at, move_id)
), cycles AS (
    SELECT *, is_low AND NOT lag(is_low, 1, true) OVER shelf AS runs_low,
           count(*) FILTER (is_delivery) OVER shelf - is_delivery::INT AS cycle_no
    FROM levels
    WINDOW shelf AS (PARTITION BY warehouse, product_id ORDER BY moved_at, move_id)
), waiting AS (
    SELECT *, count(*) FILTER (runs_low) OVER so_far > runs_low::INT AS was_waiting
    FROM cycles
    WINDOW so_far AS (PARTITION BY warehouse, product_id, cycle_no ORDER BY moved_at, move_id)
), waits AS (
    SELECT warehouse, product_id, min(moved_at) AS low_at,
           date_diff('microseconds', low_at, max(moved_at) FILTER (is_delivery)) / 3.6e9 AS waited,
           sum(if(was_waiting AND kind = 'pick' AND units > 0, units, 0)) AS demand
    FROM waiting WHERE runs_low OR was_waiting
    GROUP BY warehouse, product_id, cycle_no
)
SELECT warehouse, product_id, count(waited) AS n_waits,
       avg(waited) AS mean_wait_hours, max(waited) AS longest_wait_hours,
       (max(demand) FILTER (waited IS NOT NULL))::BIGINT AS reorder_point,
       max(low_at) FILTER (waited IS NULL) AS waiting_since
FROM waits
GROUP BY warehouse, product_id
