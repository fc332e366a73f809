SELECT event_id, device_id,
       row_number() OVER history AS seq_no,
       lag(event_type) OVER history AS prev_type,
       lead(event_type) OVER history AS next_type,
       epoch_us(event_time) - epoch_us(lag(event_time) OVER history) AS gap_micros,
       last_value(account_id IGNORE NULLS) OVER history AS last_account_id
FROM (SELECT DISTINCT event_id, device_id, event_time, event_type, account_id FROM shop_events)
WINDOW history AS (PARTITION BY device_id ORDER BY event_time, event_id)
