-- Costed measures per day of shop week 24 of 2024, plus the week total.
WITH w AS (
  SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id, w
  WHERE CAST(o.created_at AS DATE) BETWEEN w.ws AND w.ws + 6)
SELECT false AS is_total, day, CAST(dayofmonth(day) AS INTEGER) AS day_of_month, dayname(day) AS weekday,
  count(DISTINCT order_id) AS order_count,
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit,
  (SELECT ws FROM w) AS week_start, (SELECT ws + 6 FROM w) AS week_end
FROM c GROUP BY day
UNION ALL
SELECT true, NULL, NULL, NULL, count(DISTINCT order_id),
  CAST(coalesce(sum(price * quantity), 0) AS BIGINT),
  CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT),
  CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT),
  (SELECT ws FROM w), (SELECT ws + 6 FROM w)
FROM c
