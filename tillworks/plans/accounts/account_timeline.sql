WITH first_deliveries AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1
), entries (source, source_id, account_id, happened_at, detail, amount_cents) AS (
    SELECT DISTINCT 'change', change_id, account_id, changed_at, op, NULL::BIGINT
    FROM account_updates
    UNION ALL
    SELECT 'payment', payment_id, account_id, paid_at, kind, amount_cents
    FROM first_deliveries JOIN purchases USING (purchase_id)
    UNION ALL
    SELECT 'purchase', purchase_id, account_id, placed_at, status, total_cents FROM purchases
)
SELECT source, source_id, account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY happened_at, source, source_id)
           AS entry_no,
       happened_at, detail, amount_cents
FROM entries
WHERE account_id IS NOT NULL
