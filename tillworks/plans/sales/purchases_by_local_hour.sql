WITH zoned AS (
    SELECT total_cents, placed_at,
           CASE WHEN time_zone LIKE '%/%' AND time_zone IN (SELECT name FROM pg_timezone_names())
                THEN time_zone ELSE 'UTC' END AS time_zone
    FROM purchases LEFT JOIN accounts USING (account_id)
    WHERE status <> 'cancelled'
), converted AS (
    SELECT *, timezone(time_zone, timezone('UTC', placed_at)) AS local_time FROM zoned
)
SELECT time_zone, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
       count(*) AS n_purchases, sum(total_cents)::BIGINT AS revenue_cents
FROM converted
GROUP BY ALL
