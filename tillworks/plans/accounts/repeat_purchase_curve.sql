WITH buyers AS (
    SELECT channel AS first_channel, placed_at::DATE AS first_day,
           lead(placed_at::DATE) OVER history AS second_day,
           max(placed_at::DATE) OVER () AS last_day
    FROM purchases
    WHERE account_id IS NOT NULL AND status <> 'cancelled'
    WINDOW history AS (PARTITION BY account_id ORDER BY placed_at, purchase_id)
    QUALIFY row_number() OVER history = 1
), steps AS (
    SELECT first_channel, (second_day - first_day)::INT AS days_later, count(*) AS n_returned
    FROM buyers
    WHERE second_day IS NOT NULL
    GROUP BY ALL
), risks AS (
    SELECT first_channel, days_later,
           (SELECT count(*) FROM buyers
            WHERE buyers.first_channel IS NOT DISTINCT FROM steps.first_channel
              AND coalesce(second_day, last_day) - first_day >= days_later) AS n_waiting,
           n_returned
    FROM steps
)
SELECT *, 1 - product(1 - n_returned / n_waiting)
              OVER (PARTITION BY first_channel ORDER BY days_later) AS returned_share
FROM risks
