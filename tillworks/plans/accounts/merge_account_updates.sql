WITH latest AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id,
       if(op IS NULL, a.email, u.email) AS email,
       if(op IS NULL, a.country, u.country) AS country,
       if(op IS NULL, a.tier, u.tier) AS tier,
       time_zone,
       change_id AS last_change_id,
       CASE
           WHEN created_at IS NULL THEN 'inserted'
           WHEN op IS NOT NULL AND (a.email IS DISTINCT FROM u.email
                                    OR a.country IS DISTINCT FROM u.country
                                    OR a.tier IS DISTINCT FROM u.tier) THEN 'updated'
           ELSE 'unchanged'
       END AS outcome
FROM accounts a FULL JOIN latest u USING (account_id)
WHERE op IS DISTINCT FROM 'D'
