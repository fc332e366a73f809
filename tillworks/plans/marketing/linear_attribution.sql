WITH touches AS (
    SELECT DISTINCT event_id, device_id, event_time,
           lower(regexp_extract(
               '&' || regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1),
               '&utm_source=([^&]*)', 1)) AS source
    FROM shop_events
    WHERE source <> ''
), shares AS (
    SELECT event_id, total_cents / count(*) OVER (PARTITION BY purchase_id) AS credit
    FROM purchases JOIN touches USING (device_id)
    WHERE status <> 'cancelled' AND event_time BETWEEN placed_at - INTERVAL 7 DAY AND placed_at
)
SELECT date_trunc('week', event_time)::DATE AS week_start, source,
       count(DISTINCT event_id) AS n_touches, coalesce(sum(credit), 0) AS credited_cents
FROM touches LEFT JOIN shares USING (event_id)
GROUP BY ALL
