-- Completed orders of 2024-06-12 with costed lines.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, o.created_at, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE CAST(o.created_at AS DATE) = DATE '2024-06-12')
SELECT order_id, strftime(min(created_at), '%d %b %Y %H:%M') AS created_label,
  'TRX-' || left(lpad(CAST(order_id AS VARCHAR), 6, '0'), 6) AS code,
  count(DISTINCT id) AS line_count,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
FROM c GROUP BY order_id
