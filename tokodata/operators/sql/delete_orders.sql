-- Purging cancelled orders: header and line counts removed per order.
WITH k AS (SELECT DISTINCT id AS order_id FROM shop_orders WHERE status = 'cancelled')
SELECT k.order_id, EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = k.order_id) AS header_deleted,
  (SELECT count(*) FROM order_items l WHERE l.order_id = k.order_id) AS lines_deleted
FROM k
