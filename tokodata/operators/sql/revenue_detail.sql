-- Daily costed figures for the chosen day (2024-03-05), the shop week and month of 2024-06-12, and the trailing 7 days.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id),
d AS (
  SELECT day, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(unit_cost * quantity), 0) AS BIGINT) AS cost,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS gross_profit
  FROM c GROUP BY day),
m AS (
  SELECT 'day' AS mode, DATE '2024-03-05' AS s, DATE '2024-03-06' AS e
  UNION ALL SELECT 'week', CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23,
                   CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 24
  UNION ALL SELECT 'month', DATE '2024-06-01', DATE '2024-07-01'
  UNION ALL SELECT 'trailing', DATE '2024-06-05', DATE '9999-01-01')
SELECT m.mode, d.day, strftime(d.day, '%d %b %Y') AS label, order_count, revenue, cost, gross_profit
FROM d JOIN m ON d.day >= m.s AND d.day < m.e
