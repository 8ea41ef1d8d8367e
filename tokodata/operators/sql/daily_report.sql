-- Costed measures of 2024-06-12 in one row, zeros when nothing sold.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE CAST(o.created_at AS DATE) = DATE '2024-06-12')
SELECT DATE '2024-06-12' AS day, count(DISTINCT order_id) AS order_count,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS net_profit
FROM c
