WITH counts AS (
    SELECT client.country AS country, date_trunc('hour', received_at) AS hour_start,
           count(DISTINCT event_id) AS n
    FROM shop_events
    GROUP BY ALL
), grid AS (
    SELECT country,
           unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)
                 FROM counts))
               AS hour_start
    FROM (SELECT DISTINCT country FROM counts)
), filled AS (
    SELECT grid.*, coalesce(n, 0) AS n_events
    FROM grid
    LEFT JOIN counts
        ON grid.country IS NOT DISTINCT FROM counts.country AND grid.hour_start = counts.hour_start
)
SELECT *,
       median(n_events::DOUBLE) OVER history AS median_events,
       mad(n_events::DOUBLE) OVER history AS median_deviation,
       abs(n_events - median_events) > 6 * greatest(median_deviation, 1) AS is_anomaly
FROM filled
WINDOW history AS (
    PARTITION BY country, hour(hour_start) ORDER BY hour_start
    ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY hour_start >= min(hour_start) OVER () + INTERVAL 14 DAY
