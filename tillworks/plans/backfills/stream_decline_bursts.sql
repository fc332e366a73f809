WITH firsts AS (
    FROM payments
    WHERE received_at <= paid_at + INTERVAL 3 DAY
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), declines AS (
    FROM firsts WHERE kind = 'decline'
)
SELECT own.payment_id, card_ref, own.paid_at,
       greatest(own.received_at, list_sort(list(other.received_at))[5]) AS raised_at
FROM declines own JOIN declines other USING (card_ref)
WHERE other.paid_at BETWEEN own.paid_at - INTERVAL 10 MINUTE AND own.paid_at
GROUP BY own.payment_id, card_ref, own.paid_at, own.received_at
HAVING count(*) >= 5
