WITH first_deliveries AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
)
SELECT payment_id, card_ref,
       count(*) OVER ten_minutes AS attempts_10m,
       count(*) FILTER (kind = 'decline') OVER ten_minutes AS declines_10m,
       (sum(if(kind = 'capture', amount_cents, 0)) OVER one_day)::BIGINT AS captured_24h_cents,
       declines_10m >= 5 AS is_burst
FROM first_deliveries
WHERE card_ref IS NOT NULL AND kind IN ('capture', 'decline')
WINDOW ten_minutes AS (PARTITION BY card_ref ORDER BY paid_at RANGE INTERVAL 10 MINUTE PRECEDING),
       one_day AS (PARTITION BY card_ref ORDER BY paid_at RANGE INTERVAL 24 HOUR PRECEDING)
