WITH first_deliveries AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), kept AS (
    SELECT * FROM first_deliveries WHERE purchase_id IS NOT NULL AND kind IN ('capture', 'refund')
), totals AS (
    SELECT purchase_id,
           count(payment_id) AS n_payments,
           sum(CASE kind WHEN 'capture' THEN amount_cents
                         WHEN 'refund' THEN -amount_cents ELSE 0 END)::BIGINT
               AS net_cents,
           any_value(if(status IN ('cancelled', 'returned'), 0, total_cents)) AS due_cents
    FROM purchases FULL JOIN kept USING (purchase_id)
    GROUP BY 1
)
SELECT *,
       CASE
           WHEN due_cents IS NULL THEN 'unknown_purchase'
           WHEN net_cents = due_cents THEN 'settled'
           WHEN n_payments = 0 THEN 'unpaid'
           WHEN net_cents < due_cents THEN 'underpaid'
           ELSE 'overpaid'
       END AS outcome
FROM totals
