SELECT l_returnflag, l_linestatus,
       count(*) AS n_lines,
       count(DISTINCT l_orderkey) AS n_orders,
       count(DISTINCT l_partkey) AS n_parts,
       sum(l_quantity) AS sum_quantity,
       sum(l_extendedprice) AS gross,
       sum(l_extendedprice * (1 - l_discount)) AS net,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS charged,
       avg(l_discount) AS mean_discount
FROM lineitem
WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount)
  AND isfinite(l_tax)
GROUP BY ALL
