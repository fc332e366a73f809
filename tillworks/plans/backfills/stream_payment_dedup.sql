SELECT payment_id, purchase_id, paid_at, received_at, kind, amount_cents
FROM payments
WHERE received_at <= paid_at + INTERVAL 3 DAY
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
