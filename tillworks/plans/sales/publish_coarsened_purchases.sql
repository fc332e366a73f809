WITH banded AS (
    SELECT [account_id] AS buyer, placed_at, ship_country, channel,
           total_cents - (total_cents % 5000 + 5000) % 5000 AS band_cents
    FROM purchases
    WHERE status <> 'cancelled'
), by_day AS (
    SELECT *, placed_at::DATE AS on_day,
           count(DISTINCT buyer) OVER (PARTITION BY band_cents, on_day, ship_country, channel) AS n_day
    FROM banded
), by_week AS (
    SELECT *, date_trunc('week', placed_at)::DATE AS in_week,
           count(DISTINCT buyer) OVER (PARTITION BY band_cents, in_week, ship_country) AS n_week
    FROM by_day
    WHERE n_day < 5
), by_month AS (
    SELECT *, date_trunc('month', placed_at)::DATE AS in_month,
           count(DISTINCT buyer) OVER (PARTITION BY band_cents, in_month) AS n_month
    FROM by_week
    WHERE n_week < 5
)
SELECT 'day' AS grain, on_day AS period_start, band_cents, ship_country, channel
FROM by_day WHERE n_day >= 5
UNION ALL
SELECT 'week', in_week, band_cents, ship_country, NULL FROM by_week WHERE n_week >= 5
UNION ALL
SELECT 'month', in_month, band_cents, NULL, NULL FROM by_month WHERE n_month >= 5
