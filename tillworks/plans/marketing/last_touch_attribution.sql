WITH queries AS (
    SELECT *, string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&') AS pieces
    FROM shop_events
), sourced AS (
    SELECT event_id, event_time, device_id, account_id,
           lower([piece[12:] FOR piece IN pieces IF starts_with(piece, 'utm_source=')][1]) AS source
    FROM queries
), candidates AS (
    SELECT purchase_id, placed_at, event_id, event_time, source
    FROM purchases JOIN sourced USING (device_id)
    UNION ALL
    SELECT purchase_id, placed_at, event_id, event_time, source
    FROM purchases JOIN sourced USING (account_id)
), winners AS (
    SELECT * FROM candidates
    WHERE source <> '' AND event_time BETWEEN placed_at - INTERVAL 7 DAY AND placed_at
    QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT purchase_id, total_cents, event_id AS touch_event_id, event_time AS touched_at, source
FROM purchases LEFT JOIN winners USING (purchase_id)
WHERE status <> 'cancelled'
