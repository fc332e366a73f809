WITH bills AS (
    FROM purchases WHERE status != 'cancelled'
), firsts AS (
    FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), bookings AS (
    SELECT purchase_id, account_id, placed_at, date_trunc('month', placed_at)::DATE AS booked_in,
           total_cents AS billed, 0 AS paid
    FROM bills
    UNION ALL
    SELECT purchase_id, account_id, placed_at,
           date_trunc('month', greatest(paid_at, received_at, placed_at))::DATE, 0, amount_cents
    FROM firsts JOIN bills USING (purchase_id)
    WHERE kind = 'capture'
), balances AS (
    SELECT account_id, month_start, last_day(month_start) - placed_at::DATE AS age,
           sum(if(booked_in < month_start, billed - paid, 0)) AS opening,
           sum(if(booked_in = month_start, billed, 0)) AS billed,
           sum(if(booked_in = month_start, paid, 0)) AS paid,
           sum(billed - paid) AS balance
    FROM bookings
    JOIN (SELECT DISTINCT booked_in AS month_start FROM bookings) ON booked_in <= month_start
    GROUP BY account_id, month_start, purchase_id, placed_at
)
SELECT account_id, month_start, sum(opening)::BIGINT AS opening_cents,
       sum(billed)::BIGINT AS billed_cents, sum(paid)::BIGINT AS paid_cents,
       sum(balance)::BIGINT AS closing_cents,
       sum(if(balance > 0 AND age <= 30, balance, 0))::BIGINT AS owed_0_30_cents,
       sum(if(balance > 0 AND age BETWEEN 31 AND 60, balance, 0))::BIGINT AS owed_31_60_cents,
       sum(if(balance > 0 AND age > 60, balance, 0))::BIGINT AS owed_older_cents,
       sum(least(balance, 0))::BIGINT AS credit_cents
FROM balances
GROUP BY account_id, month_start
