SELECT event_time::DATE AS event_day, platform,
       count(*) AS n_loads,
       quantile_cont(load_ms, 0.5::DOUBLE) AS p50_ms,
       quantile_cont(load_ms, 0.95::DOUBLE) AS p95_ms,
       quantile_cont(load_ms, 0.99::DOUBLE) AS p99_ms,
       avg(load_ms) AS mean_ms,
       stddev_samp(load_ms) AS stddev_ms
FROM (SELECT DISTINCT event_id, event_time, client.platform AS platform, load_ms FROM shop_events)
WHERE load_ms >= 0
GROUP BY ALL
