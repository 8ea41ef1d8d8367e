-- Pairs of products on completed orders, with the lift over independent choice.
WITH b AS (SELECT DISTINCT o.id, i.product_id AS p FROM shop_orders o JOIN order_items i ON i.order_id = o.id
           WHERE o.status = 'completed' AND i.product_id IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders, any_value(nx.n) AS orders_a, any_value(ny.n) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.id = y.id AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY x.p, y.p
