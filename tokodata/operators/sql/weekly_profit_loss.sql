-- Profit and loss per (calendar year, ISO week number) with sales.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE o.created_at IS NOT NULL),
agg AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(weekofyear(day) AS INTEGER) AS week,
    count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
  FROM c GROUP BY 1, 2)
SELECT year, week,
  CAST(date_trunc('week', make_date(year, 1, 1)) AS DATE) + 7 * (week - 1) AS start_date,
  CAST(date_trunc('week', make_date(year, 1, 1)) AS DATE) + 7 * (week - 1) + 6 AS end_date,
  order_count, revenue, cost, gross_profit, gross_profit AS net_profit,
  CASE WHEN revenue > 0 THEN sign(gross_profit * 100.0 / revenue) * floor(abs(gross_profit * 100.0 / revenue) * 100 + 0.5) / 100 ELSE 0.0 END AS margin_pct
FROM agg
