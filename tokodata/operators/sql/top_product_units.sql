-- Units of the five best sellers of the shop week of 2024-06-12.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
c AS (
  SELECT DISTINCT l.id, l.product_id, l.quantity
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id, w
  WHERE CAST(o.created_at AS DATE) BETWEEN ws AND ws + 6),
a AS (SELECT product_id, sum(quantity) AS units FROM c GROUP BY product_id ORDER BY units DESC, product_id LIMIT 5)
SELECT CAST(coalesce(sum(units), 0) AS BIGINT) AS units FROM a
