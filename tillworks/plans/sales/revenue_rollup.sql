SELECT (3 - bit_count(grouping(month_start, ship_country, channel)))::INT AS detail,
       month_start, ship_country, channel,
       count(*) AS n_purchases,
       count(DISTINCT account_id) AS n_buyers,
       sum(total_cents)::BIGINT AS revenue_cents
FROM (SELECT *, date_trunc('month', placed_at)::DATE AS month_start FROM purchases)
WHERE status <> 'cancelled'
GROUP BY ROLLUP (month_start, ship_country, channel)
HAVING n_purchases > 0
