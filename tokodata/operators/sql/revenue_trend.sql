-- Completed-line revenue and orders per day since 2024-06-05 (7 days before 2024-06-12), no upper bound.
WITH s AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  WHERE o.created_at >= TIMESTAMP '2024-06-05')
SELECT day, CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue, count(DISTINCT order_id) AS order_count
FROM s GROUP BY day
