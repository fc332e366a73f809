WITH captures AS (
    SELECT * FROM payments
    WHERE kind = 'capture' AND received_at BETWEEN paid_at AND paid_at + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT p.purchase_id, placed_at, payment_id, paid_at, amount_cents
FROM purchases p
LEFT JOIN captures c
    ON p.purchase_id = c.purchase_id AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 1 HOUR
