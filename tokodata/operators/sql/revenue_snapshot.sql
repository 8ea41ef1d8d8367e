-- Revenue of all completed lines today and this shop week (as of 2024-06-12), and this week's completed headers.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
s AS (
  SELECT DISTINCT l.id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed')
SELECT
  CAST(coalesce((SELECT sum(price * quantity) FROM s WHERE day = DATE '2024-06-12'), 0) AS BIGINT) AS today_revenue,
  CAST(coalesce((SELECT sum(price * quantity) FROM s, w WHERE day BETWEEN ws AND ws + 6), 0) AS BIGINT) AS week_revenue,
  (SELECT count(*) FROM shop_orders, w WHERE status = 'completed' AND CAST(created_at AS DATE) BETWEEN ws AND ws + 6) AS week_orders
