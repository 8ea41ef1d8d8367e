-- Costed measures per day of June 2024, plus the month total.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE o.created_at >= TIMESTAMP '2024-06-01' AND o.created_at < TIMESTAMP '2024-07-01')
SELECT false AS is_total, day, CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
  count(DISTINCT order_id) AS order_count,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
FROM c GROUP BY day
UNION ALL
SELECT true, NULL, NULL, count(DISTINCT order_id),
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT),
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT),
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT)
FROM c
