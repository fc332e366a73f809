SELECT event_time::DATE AS event_day,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT device_id) AS n_devices,
       count(DISTINCT account_id) AS n_accounts,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS n_purchases,
       max(CASE WHEN received_at < '2024-03-01' THEN 1
                WHEN received_at < '2024-03-25' THEN 2 ELSE 3 END)
           AS last_increment
FROM shop_events
GROUP BY ALL
