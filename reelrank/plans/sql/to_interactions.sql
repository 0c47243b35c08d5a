SELECT o_custkey AS user_id, l_partkey AS item_id, l_quantity AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
