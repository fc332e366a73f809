SELECT c_custkey, n_name,
       count(o_orderkey) AS n_open_orders,
       sum(if(isfinite(o_totalprice), round(o_totalprice * 100)::BIGINT, 0))::BIGINT
           AS open_cents,
       min(o_orderdate) AS oldest_open_at
FROM customer
LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN orders ON o_custkey = c_custkey AND o_orderstatus = 'O'
GROUP BY ALL
