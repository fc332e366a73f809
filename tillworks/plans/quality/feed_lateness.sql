WITH arrivals AS (
    SELECT 'shop_events' AS feed, event_time AS happened_at, received_at FROM shop_events
    UNION ALL SELECT 'payments', paid_at, received_at FROM payments
    UNION ALL SELECT 'account_updates', changed_at, received_at FROM account_updates
), delays AS (
    SELECT feed, date_trunc('week', received_at)::DATE AS week_start,
           ((epoch_us(received_at) - epoch_us(happened_at)) // 1000000)::DOUBLE AS delay
    FROM arrivals
)
SELECT feed, week_start, count(*) AS n_rows, min(delay) AS min_s,
       quantile_cont(delay, 0.5) AS p50_s, quantile_cont(delay, 0.95) AS p95_s,
       quantile_cont(delay, 0.99) AS p99_s, max(delay) AS max_s
FROM delays
GROUP BY feed, week_start
