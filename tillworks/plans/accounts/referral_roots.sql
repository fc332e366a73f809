WITH RECURSIVE tree (account_id, root_id, depth) AS (
    SELECT account_id, account_id, 0::BIGINT
    FROM accounts a
    WHERE NOT EXISTS (SELECT 1 FROM accounts inviter WHERE inviter.account_id = a.referred_by)
    UNION ALL
    SELECT a.account_id, root_id, depth + 1
    FROM accounts a JOIN tree ON a.referred_by = tree.account_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM tree
)
SELECT account_id, root_id, depth, tree_size, root_id IS NULL AS is_looped
FROM accounts LEFT JOIN sized USING (account_id)
