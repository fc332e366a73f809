WITH states AS (
    SELECT account_id, created_at AS since, NULL AS change_id, tier FROM accounts
    UNION ALL
    SELECT account_id, changed_at, change_id, if(op = 'D', NULL, tier) FROM account_updates
), tiered AS (
    SELECT purchases.*, tier
    FROM purchases
    LEFT JOIN states ON states.account_id = purchases.account_id AND since <= placed_at
    WHERE status <> 'cancelled'
    QUALIFY row_number()
        OVER (PARTITION BY purchase_id ORDER BY since DESC, change_id DESC NULLS LAST) = 1
)
SELECT date_trunc('week', placed_at)::DATE AS week_start, tier, count(*) AS n_purchases,
       count(DISTINCT account_id) AS n_buyers, sum(total_cents)::BIGINT AS revenue_cents
FROM tiered
GROUP BY ALL
