-- Customers' completed orders created 2024-01-01 to 2024-06-30, with item counts.
WITH l AS (SELECT DISTINCT id, order_id, quantity FROM order_items)
SELECT o.id, o.user_id, o.order_number, o.status, o.total, o.created_at,
  count(l.id) AS item_count, sum(l.quantity) AS total_items
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
WHERE o.user_id IS NOT NULL AND o.status = 'completed'
  AND CAST(o.created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL
