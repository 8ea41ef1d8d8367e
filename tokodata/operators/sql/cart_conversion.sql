-- Adds to customers' carts and the orders with the same product within seven days.
WITH a AS (
  SELECT DISTINCT seq, ts, cart_id AS user_id, product_id FROM cart_events
  WHERE action = 'add' AND product_id IS NOT NULL AND cart_id IN (SELECT id FROM accounts)),
b AS (
  SELECT DISTINCT o.user_id, i.product_id, o.created_at FROM shop_orders o JOIN order_items i ON i.order_id = o.id),
c AS (
  SELECT a.seq, a.product_id, a.user_id, min(epoch_us(b.created_at) - epoch_us(a.ts)) / 3600000000.0 AS hours
  FROM a LEFT JOIN b ON b.user_id = a.user_id AND b.product_id = a.product_id
    AND b.created_at >= a.ts AND b.created_at <= a.ts + INTERVAL 168 HOURS
  GROUP BY ALL)
SELECT product_id, count(*) AS adds, count(hours) AS converted_adds, count(DISTINCT user_id) AS customers,
  count(DISTINCT user_id) FILTER (WHERE hours IS NOT NULL) AS buyers,
  count(DISTINCT user_id) FILTER (WHERE hours IS NOT NULL) / count(DISTINCT user_id) AS conversion, avg(hours) AS mean_hours
FROM c GROUP BY product_id
