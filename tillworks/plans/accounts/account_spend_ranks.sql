WITH buyers AS (
    SELECT account_id, sum(total_cents)::BIGINT AS spend_cents
    FROM purchases
    WHERE account_id IS NOT NULL AND status <> 'cancelled'
    GROUP BY account_id
)
SELECT *,
       row_number() OVER by_row AS row_no,
       rank() OVER by_spend AS spend_rank,
       dense_rank() OVER by_spend AS dense_spend_rank,
       percent_rank() OVER by_spend AS rank_share,
       (ntile(10) OVER by_row)::INT AS decile,
       (sum(spend_cents) OVER by_row)::BIGINT AS cumulative_cents
FROM buyers
WINDOW by_spend AS (ORDER BY spend_cents DESC), by_row AS (ORDER BY spend_cents DESC, account_id)
