-- Costed measures per month of 2024, plus the year total.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, o.created_at, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE o.created_at >= TIMESTAMP '2024-01-01' AND o.created_at < TIMESTAMP '2025-01-01')
SELECT false AS is_total, CAST(month(created_at) AS INTEGER) AS month,
  count(DISTINCT order_id) AS order_count,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
FROM c GROUP BY month(created_at)
UNION ALL
SELECT true, NULL, count(DISTINCT order_id),
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT),
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT),
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT)
FROM c
