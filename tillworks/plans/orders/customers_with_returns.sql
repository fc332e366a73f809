SELECT c_custkey, c_name, c_mktsegment
FROM customer
WHERE EXISTS (
    SELECT 1
    FROM orders JOIN lineitem ON l_orderkey = o_orderkey
    WHERE o_custkey = c_custkey AND o_orderpriority = '1-URGENT' AND l_returnflag = 'R'
)
