-- The admin dashboard's figures for 2024-06-12.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
s AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, l.product_id
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'),
ws AS (SELECT s.* FROM s, w WHERE day BETWEEN ws AND ws + 6),
po AS (SELECT order_id, sum(price * quantity) AS rev FROM ws GROUP BY order_id),
k AS (SELECT ws.price, ws.quantity, p.unit_cost FROM ws JOIN products p ON p.id = ws.product_id),
kp AS (SELECT CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS profit,
              coalesce(sum(price * quantity), 0) AS rev FROM k)
SELECT
  (SELECT count(*) FROM shop_orders) AS all_orders,
  (SELECT count(*) FROM shop_orders WHERE CAST(created_at AS DATE) = DATE '2024-06-12') AS today_orders,
  (SELECT count(*) FROM products) AS product_count,
  (SELECT count(*) FROM products WHERE status = 'active') AS active_products,
  (SELECT count(*) FROM accounts WHERE role = 'user') AS customers,
  (SELECT count(*) FROM accounts WHERE role = 'user' AND CAST(created_at AS DATE) >= DATE '2024-05-12') AS new_customers,
  (SELECT count(DISTINCT order_id) FROM s WHERE day = DATE '2024-06-12') AS today_sales_orders,
  (SELECT CAST(coalesce(sum(price * quantity), 0) AS BIGINT) FROM s WHERE day = DATE '2024-06-12') AS today_revenue,
  (SELECT count(DISTINCT order_id) FROM ws) AS week_sales_orders,
  (SELECT CAST(coalesce(sum(price * quantity), 0) AS BIGINT) FROM ws) AS week_revenue,
  (SELECT coalesce(avg(rev), 0.0) FROM po) AS week_average,
  (SELECT profit FROM kp) AS week_profit,
  (SELECT CASE WHEN rev > 0 THEN profit * 100.0 / rev ELSE 0.0 END FROM kp) AS week_margin
