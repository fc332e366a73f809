WITH timely AS (
    SELECT DISTINCT * EXCLUDE (url, client, experiments, props)
    FROM shop_events
    WHERE event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 10 MINUTE
)
SELECT date_trunc('hour', event_time) AS hour_start, event_type,
       count(*) AS n_events, count(account_id) AS n_signed_in, max(load_ms) AS max_load_ms
FROM timely
GROUP BY ALL
