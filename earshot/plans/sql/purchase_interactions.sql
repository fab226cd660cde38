-- Quantities bought per customer and part.
SELECT o_custkey AS user_id, l_partkey AS item_id, sum(l_quantity) AS weight, count(*) AS n_lines, p_name AS item_name
FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
GROUP BY ALL
