-- Overview for 2024-06-12: revenue from all completed lines, cost from known products, header counts.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
s AS (
  SELECT DISTINCT l.id, CAST(o.created_at AS DATE) AS day, l.price, l.quantity, l.product_id
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'),
sc AS (SELECT s.*, p.unit_cost FROM s LEFT JOIN products p ON p.id = s.product_id),
h AS (SELECT CAST(created_at AS DATE) AS day FROM shop_orders WHERE status = 'completed'),
f AS (
  SELECT
    CAST(coalesce((SELECT sum(price * quantity) FROM sc WHERE day = DATE '2024-06-12'), 0) AS BIGINT) AS tr,
    CAST(coalesce((SELECT sum(unit_cost * quantity) FROM sc WHERE day = DATE '2024-06-12'), 0) AS BIGINT) AS tc,
    CAST(coalesce((SELECT sum(price * quantity) FROM sc, w WHERE day BETWEEN ws AND ws + 6), 0) AS BIGINT) AS wr,
    CAST(coalesce((SELECT sum(unit_cost * quantity) FROM sc, w WHERE day BETWEEN ws AND ws + 6), 0) AS BIGINT) AS wc,
    (SELECT count(*) FROM h, w WHERE day BETWEEN ws AND ws + 6) AS wo,
    CAST(coalesce((SELECT sum(price * quantity) FROM sc WHERE day >= DATE '2024-06-01' AND day < DATE '2024-07-01'), 0) AS BIGINT) AS mr,
    CAST(coalesce((SELECT sum(unit_cost * quantity) FROM sc WHERE day >= DATE '2024-06-01' AND day < DATE '2024-07-01'), 0) AS BIGINT) AS mc,
    (SELECT count(*) FROM h WHERE day >= DATE '2024-06-01' AND day < DATE '2024-07-01') AS mo)
SELECT tr AS today_revenue, tc AS today_cost, tr - tc AS today_profit,
  wr AS week_revenue, wc AS week_cost, wr - wc AS week_profit,
  CASE WHEN wr > 0 THEN floor((wr - wc) * 100.0 / wr * 100 + 0.5) / 100 ELSE 0.0 END AS week_margin,
  wo AS week_orders,
  CAST(CASE WHEN wo > 0 THEN floor(wr * 1.0 / wo + 0.5) ELSE 0 END AS BIGINT) AS week_average,
  mr AS month_revenue, mc AS month_cost, mr - mc AS month_profit,
  CASE WHEN mr > 0 THEN floor((mr - mc) * 100.0 / mr * 100 + 0.5) / 100 ELSE 0.0 END AS month_margin,
  mo AS month_orders
FROM f
