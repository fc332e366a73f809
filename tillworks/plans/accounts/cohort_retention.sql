WITH bought AS (
    SELECT account_id, total_cents, date_trunc('week', placed_at)::DATE AS week,
           min(week) OVER (PARTITION BY account_id) AS cohort_week
    FROM purchases
    WHERE account_id IS NOT NULL AND status <> 'cancelled'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT account_id) AS cohort_size FROM bought GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, cohort_size,
       count(DISTINCT account_id) AS n_buyers,
       sum(total_cents)::BIGINT AS revenue_cents,
       n_buyers / cohort_size AS retention
FROM bought JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
