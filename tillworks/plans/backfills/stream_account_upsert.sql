WITH latest AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id,
       CASE WHEN op IS NULL THEN a.email WHEN op <> 'D' THEN u.email END AS email,
       CASE WHEN op IS NULL THEN a.country WHEN op <> 'D' THEN u.country END AS country,
       CASE WHEN op IS NULL THEN a.tier WHEN op <> 'D' THEN u.tier END AS tier,
       op IS NOT DISTINCT FROM 'D' AS is_deleted,
       change_id AS last_change_id,
       changed_at AS last_changed_at
FROM accounts a FULL JOIN latest u USING (account_id)
