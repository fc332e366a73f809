SELECT o_orderkey, o_custkey, o_orderstatus, o_orderdate
FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
