-- June 2024 revenue, profit and completed headers, with the units of the shop week's five best sellers.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
s AS (
  SELECT DISTINCT l.id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, l.product_id
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'),
sc AS (SELECT s.*, p.unit_cost, p.id AS pid FROM s LEFT JOIN products p ON p.id = s.product_id),
m AS (SELECT CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS rev,
             CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost
      FROM sc WHERE day >= DATE '2024-06-01' AND day < DATE '2024-07-01'),
t AS (SELECT pid, sum(quantity) AS u FROM sc, w WHERE pid IS NOT NULL AND day BETWEEN ws AND ws + 6
      GROUP BY pid ORDER BY u DESC, pid LIMIT 5)
SELECT rev AS month_revenue, rev - cost AS month_profit,
  (SELECT count(*) FROM shop_orders WHERE status = 'completed' AND created_at >= TIMESTAMP '2024-06-01' AND created_at < TIMESTAMP '2024-07-01') AS month_orders,
  CAST(coalesce((SELECT sum(u) FROM t), 0) AS BIGINT) AS week_top_units
FROM m
