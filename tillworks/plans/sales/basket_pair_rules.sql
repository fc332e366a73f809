WITH baskets AS (
    SELECT DISTINCT purchase_id, product_id
    FROM purchase_lines JOIN purchases USING (purchase_id)
    WHERE product_id IS NOT NULL AND quantity > 0 AND status <> 'cancelled'
), held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_holding FROM baskets
)
SELECT a.product_id AS if_product, b.product_id AS then_product,
       count(*) AS n_baskets,
       n_baskets / a.n_holding AS confidence,
       confidence * (SELECT count(DISTINCT purchase_id) FROM baskets) / b.n_holding AS lift
FROM held a JOIN held b ON a.purchase_id = b.purchase_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.n_holding, b.n_holding
HAVING n_baskets >= 3
