WITH baskets AS (
    SELECT DISTINCT purchase_id, product_id
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND status <> 'cancelled'
), twos AS (
    SELECT purchase_id, [a.product_id, b.product_id] AS ids
    FROM baskets a JOIN baskets b USING (purchase_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT purchase_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN baskets USING (purchase_id)
    WHERE twos.ids[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 5
), fours AS (
    SELECT purchase_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN baskets USING (purchase_id)
    WHERE threes.ids[3] < product_id
)
SELECT ids AS product_ids, len(ids)::INT AS set_size, count(*) AS n_baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
HAVING n_baskets >= 5
