SELECT r_name,
       count(*) AS n_lines,
       sum(if(isfinite(l_extendedprice), round(l_extendedprice * 100)::BIGINT, NULL))::BIGINT
           AS gross_cents
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY r_name
