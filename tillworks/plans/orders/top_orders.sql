WITH totals AS (
    SELECT o_orderkey, o_custkey, count(*) AS n_lines,
           sum(round(l_extendedprice * 100)::BIGINT)::BIGINT AS gross_cents
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE isfinite(l_extendedprice)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY gross_cents DESC, o_orderkey))::INT AS place, *
FROM totals
QUALIFY place <= 100
