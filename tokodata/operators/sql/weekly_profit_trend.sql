-- Costed figures per day of the shop week of 2024-06-12.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
c AS (
  SELECT DISTINCT l.id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id, w
  WHERE CAST(o.created_at AS DATE) BETWEEN ws AND ws + 6)
SELECT day, dayname(day) AS weekday,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
FROM c GROUP BY day
