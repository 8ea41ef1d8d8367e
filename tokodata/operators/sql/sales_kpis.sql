-- Orders with completed lines and their revenue on 2024-06-12 and in its shop week.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
s AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed')
SELECT count(DISTINCT order_id) FILTER (WHERE day = DATE '2024-06-12') AS today_orders,
  CAST(coalesce(sum(price * quantity) FILTER (WHERE day = DATE '2024-06-12'), 0) AS BIGINT) AS today_revenue,
  count(DISTINCT order_id) FILTER (WHERE day BETWEEN ws AND ws + 6) AS week_orders,
  CAST(coalesce(sum(price * quantity) FILTER (WHERE day BETWEEN ws AND ws + 6), 0) AS BIGINT) AS week_revenue
FROM s, w
