WITH parts AS (
    SELECT *, string_split(lower(trim(email, ' ')), '@') AS part FROM accounts
), keyed AS (
    SELECT account_id, created_at, split_part(part[1], '+', 1) || '@' || part[2] AS email_key
    FROM parts
    WHERE len(part) = 2 AND split_part(part[1], '+', 1) <> '' AND part[2] <> ''
)
SELECT account_id, email_key,
       count(*) OVER (PARTITION BY email_key) AS group_size,
       first_value(account_id) OVER (PARTITION BY email_key ORDER BY created_at, account_id)
           AS survivor_id
FROM keyed
QUALIFY group_size > 1
