WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS n
    FROM (SELECT DISTINCT event_id, device_id, event_time, event_type FROM shop_events)
), entries AS (
    SELECT device_id, event_time::DATE AS entry_day, min(n) AS viewed,
           min(event_time) + INTERVAL 24 HOUR AS deadline
    FROM history
    WHERE event_type = 'product_view'
    GROUP BY 1, 2
), carts AS (
    SELECT *, (SELECT min(n) FROM history h
               WHERE h.device_id = e.device_id AND event_type = 'add_to_cart'
                 AND n > viewed AND event_time <= deadline) AS carted
    FROM entries e
), checkouts AS (
    SELECT *, (SELECT min(n) FROM history h
               WHERE h.device_id = e.device_id AND event_type = 'checkout'
                 AND n > carted AND event_time <= deadline) AS checked_out
    FROM carts e
), bought AS (
    SELECT *, (SELECT min(n) FROM history h
               WHERE h.device_id = e.device_id AND event_type = 'purchase'
                 AND n > checked_out AND event_time <= deadline) AS purchased
    FROM checkouts e
)
SELECT entry_day, count(*) AS n_viewed, count(carted) AS n_carted,
       count(checked_out) AS n_checked_out, count(purchased) AS n_purchased
FROM bought
GROUP BY entry_day
