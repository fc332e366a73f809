WITH first_deliveries AS (
    SELECT *, date_trunc('week', paid_at)::DATE AS week_start
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT CASE grouping(pay_method, card_country)
           WHEN 1 THEN 'week_method' WHEN 2 THEN 'card_country' ELSE 'total'
       END AS breakdown,
       week_start, pay_method, card_country,
       count(*) AS n_attempts,
       count(*) FILTER (kind = 'capture') AS n_captures,
       sum(if(kind = 'capture', amount_cents, 0))::BIGINT AS captured_cents,
       n_captures / n_attempts AS approval_rate
FROM first_deliveries
WHERE kind IN ('capture', 'decline')
GROUP BY GROUPING SETS ((week_start, pay_method), (card_country), ())
HAVING n_attempts > 0
