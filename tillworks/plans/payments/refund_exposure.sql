WITH firsts AS (
    SELECT *, date_trunc('week', paid_at)::DATE AS paid_in
    FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), counted AS (
    SELECT *, max(paid_in) FILTER (kind = 'capture') OVER () AS open_week
    FROM firsts WHERE purchase_id IS NOT NULL QUALIFY paid_in < open_week
), sales AS (
    SELECT purchase_id, pay_method, paid_in AS week_start, open_week - paid_in - 7 AS age,
           sum(amount_cents) OVER (PARTITION BY purchase_id) AS captured
    FROM counted WHERE kind = 'capture'
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY paid_at, payment_id) = 1
), refunds AS (
    SELECT sales.pay_method, week_start, greatest(paid_in - week_start, 0) AS delay, amount_cents
    FROM counted JOIN sales USING (purchase_id) WHERE kind = 'refund'
), weeks AS (
    SELECT pay_method, week_start, age, sum(captured)::BIGINT AS captured_cents
    FROM sales GROUP BY ALL
), rates AS (
    SELECT delays.pay_method, delay, refunded / nullif(sum(captured_cents), 0) AS rate
    FROM (SELECT pay_method, delay, sum(amount_cents) AS refunded FROM refunds GROUP BY ALL) delays
    JOIN weeks ON weeks.pay_method IS NOT DISTINCT FROM delays.pay_method AND age >= delay
    GROUP BY delays.pay_method, delay, refunded
)
SELECT pay_method, week_start, captured_cents,
       (SELECT coalesce(sum(amount_cents), 0) FROM refunds
        WHERE refunds.pay_method IS NOT DISTINCT FROM weeks.pay_method
          AND refunds.week_start = weeks.week_start)::BIGINT AS refunded_cents,
       captured_cents * (SELECT coalesce(sum(rate), 0) FROM rates
                         WHERE rates.pay_method IS NOT DISTINCT FROM weeks.pay_method
                           AND delay > age) AS expected_cents
FROM weeks
