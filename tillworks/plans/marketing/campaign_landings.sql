WITH queries AS (
    SELECT event_id, device_id, event_time::DATE AS event_day,
           string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&') AS pieces
    FROM shop_events
), raw AS (
    SELECT *,
           [[piece[12:] FOR piece IN pieces IF starts_with(piece, 'utm_source=')][1],
            [piece[14:] FOR piece IN pieces IF starts_with(piece, 'utm_campaign=')][1]]
                AS parameters
    FROM queries
), decoded AS (
    SELECT *,
           [
               nullif(lower(if(
                   regexp_full_match(text, '([^%]|%[0-9A-Fa-f]{2})*'),
                   coalesce(try(url_decode(replace(text, '+', ' '))), text),
                   text
               )), '')
               FOR text IN parameters
           ] AS clean
    FROM raw
)
SELECT event_day, clean[1] AS source, clean[2] AS campaign,
       count(DISTINCT event_id) AS n_events, count(DISTINCT device_id) AS n_devices
FROM decoded
WHERE clean[1] IS NOT NULL
GROUP BY ALL
