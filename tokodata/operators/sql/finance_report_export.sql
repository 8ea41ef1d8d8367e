-- One document per Monday-started week, month and year with sales: ordered detail rows and summary.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id),
k AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start, day AS start, * FROM c
  UNION ALL SELECT 'month', CAST(date_trunc('month', day) AS DATE), day, * FROM c
  UNION ALL SELECT 'year', CAST(date_trunc('year', day) AS DATE), CAST(date_trunc('month', day) AS DATE), * FROM c),
d AS (
  SELECT grain, period_start, start, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
  FROM k GROUP BY 1, 2, 3),
s AS (
  SELECT grain, period_start, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
  FROM k GROUP BY 1, 2),
g AS (
  SELECT grain, period_start, list({'start': start, 'order_count': order_count, 'revenue': revenue, 'cost': cost,
    'gross_profit': gross_profit} ORDER BY start) AS detail FROM d GROUP BY 1, 2)
SELECT s.grain, s.period_start, g.detail, s.order_count, s.revenue, s.cost, s.gross_profit
FROM s JOIN g ON g.grain = s.grain AND g.period_start = s.period_start
