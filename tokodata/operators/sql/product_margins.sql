-- Units, revenue, profit, margin and band per product sold.
WITH c AS (
  SELECT DISTINCT l.id, l.product_id, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id),
a AS (
  SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS profit
  FROM c GROUP BY product_id),
m AS (SELECT *, CASE WHEN revenue > 0 THEN profit * 100.0 / revenue ELSE 0.0 END AS margin FROM a)
SELECT product_id, units, revenue, profit,
  sign(margin) * floor(abs(margin) * 10 + 0.5) / 10 AS margin_pct,
  CASE WHEN margin >= 20 THEN 'high' WHEN margin >= 10 THEN 'medium' ELSE 'low' END AS band
FROM m
