WITH counted AS (
    SELECT * FROM price_changes
    QUALIFY price_id = max(price_id) OVER (PARTITION BY product_id, valid_from)
), periods AS (
    SELECT *,
           lead(valid_from, 1, 'infinity') OVER (PARTITION BY product_id ORDER BY valid_from)
               AS valid_to
    FROM counted
), days AS (
    SELECT range AS day_start, range + INTERVAL 1 DAY AS day_end
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)
), pieces AS (
    SELECT *,
           epoch_us(least(valid_to, day_end)) - epoch_us(greatest(valid_from, day_start)) AS micros
    FROM periods JOIN days ON valid_from < day_end AND valid_to > day_start
)
SELECT product_id, day_start::DATE AS price_day,
       max(price_cents) FILTER (valid_to >= day_end) AS close_cents,
       sum(price_cents::HUGEINT * micros) / sum(micros) FILTER (price_cents IS NOT NULL)
           AS mean_cents,
       count(*) FILTER (valid_from >= day_start) AS n_changes
FROM pieces
GROUP BY product_id, day_start
