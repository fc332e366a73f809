WITH erased AS (
    SELECT account_id FROM account_updates
    GROUP BY account_id
    HAVING last(op ORDER BY changed_at, change_id) = 'D'
), counts (table_name, rows_before, rows_deleted, rows_changed) AS (
    SELECT 'accounts', count(*),
           count(*) FILTER (account_id IN (FROM erased)),
           count(*) FILTER (account_id NOT IN (FROM erased) AND referred_by IN (FROM erased))
    FROM accounts
    UNION ALL
    SELECT 'shop_events', count(*), count(*) FILTER (account_id IN (FROM erased)), 0
    FROM shop_events
    UNION ALL
    SELECT 'purchases', count(*), 0, count(*) FILTER (account_id IN (FROM erased)) FROM purchases
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counts
