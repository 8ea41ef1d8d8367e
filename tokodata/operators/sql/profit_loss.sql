-- Profit and loss for the day, shop week, month and year of 2024-06-12.
WITH c AS (
  SELECT DISTINCT l.id, l.order_id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id),
per AS (
  SELECT 'day' AS grain, '2024-06-12' AS label, DATE '2024-06-12' AS s, DATE '2024-06-13' AS e
  UNION ALL SELECT 'week', 'Minggu Ke-24', CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23,
                   CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 24
  UNION ALL SELECT 'month', 'Bulan Juni 2024', DATE '2024-06-01', DATE '2024-07-01'
  UNION ALL SELECT 'year', 'Tahun 2024', DATE '2024-01-01', DATE '2025-01-01'),
agg AS (
  SELECT per.grain, per.label, count(DISTINCT c.order_id) AS order_count,
    CAST(coalesce(sum(c.price * c.quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum(c.unit_cost * c.quantity), 0) AS BIGINT) AS cost,
    CAST(coalesce(sum((c.price - c.unit_cost) * c.quantity), 0) AS BIGINT) AS gross_profit
  FROM per LEFT JOIN c ON c.day >= per.s AND c.day < per.e
  GROUP BY per.grain, per.label)
SELECT grain, label, order_count, revenue, cost, gross_profit, gross_profit AS net_profit,
  CASE WHEN revenue > 0 THEN sign(gross_profit * 100.0 / revenue) * floor(abs(gross_profit * 100.0 / revenue) * 100 + 0.5) / 100 ELSE 0.0 END AS margin_pct
FROM agg
