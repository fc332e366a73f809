WITH log AS (
    SELECT account_id, created_at AS valid_from, NULL AS change_id, true AS present,
           email, country, tier
    FROM accounts
    UNION ALL
    SELECT account_id, changed_at, change_id, op <> 'D', email, country, tier FROM account_updates
), states AS (
    SELECT *, if(present, to_json([email, country, tier])::TEXT, 'absent') AS state
    FROM log
    QUALIFY row_number()
        OVER (PARTITION BY account_id, valid_from ORDER BY change_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY valid_from) AS version_no,
       email, country, tier, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE present
