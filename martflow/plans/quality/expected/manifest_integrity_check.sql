WITH judged_orders AS (
    SELECT o_orderkey, if(o_custkey IN (SELECT c_custkey FROM customer), 'accepted', 'no_customer') AS verdict FROM orders
),
judged AS (
    SELECT 'orders' AS table_name, verdict AS outcome, o_orderkey AS order_key FROM judged_orders
    UNION ALL
    SELECT 'lineitem',
           CASE WHEN verdict IS NULL THEN 'no_order' WHEN verdict <> 'accepted' THEN 'rejected_order'
                WHEN l_partkey IN (SELECT p_partkey FROM part) THEN 'accepted' ELSE 'no_part' END,
           l_orderkey
    FROM lineitem LEFT JOIN judged_orders ON l_orderkey = o_orderkey
)
SELECT table_name, outcome, count(order_key) AS row_count, count(DISTINCT order_key) AS order_count
FROM (
    VALUES ('orders', 'no_customer'), ('orders', 'accepted'), ('lineitem', 'no_order'), ('lineitem', 'rejected_order'),
           ('lineitem', 'no_part'), ('lineitem', 'accepted')
) possible (table_name, outcome)
LEFT JOIN judged USING (table_name, outcome) GROUP BY ALL
