WITH valid AS (
    SELECT *, coalesce(ends_at, 'infinity') AS until
    FROM promotions
    WHERE ends_at IS NULL OR ends_at > starts_at
), openings AS (
    SELECT DISTINCT product_id, starts_at AS period_start
    FROM valid a
    WHERE NOT EXISTS (
        SELECT 1 FROM valid b
        WHERE b.product_id = a.product_id AND b.starts_at < a.starts_at AND b.until >= a.starts_at
    )
)
SELECT valid.product_id, period_start,
       nullif(max(until), 'infinity') AS period_end,
       count(*) AS n_promotions,
       max(percent_off) AS max_percent_off
FROM valid
ASOF JOIN openings ON valid.product_id = openings.product_id AND starts_at >= period_start
GROUP BY ALL
