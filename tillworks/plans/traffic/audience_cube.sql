SELECT grouping(platform, country, event_type)::INT AS omitted, platform, country, event_type,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT device_id) AS n_devices,
       count(DISTINCT account_id) AS n_accounts
FROM (SELECT *, client.platform AS platform, client.country AS country FROM shop_events)
GROUP BY CUBE (platform, country, event_type)
HAVING n_events > 0
