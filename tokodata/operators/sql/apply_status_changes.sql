-- Latest valid admin status change per existing order.
WITH v AS (SELECT a.* FROM order_actions a JOIN shop_orders o ON o.id = a.order_id
           WHERE a.action = 'status' AND a.status IN ('pending', 'confirmed', 'processing', 'completed', 'cancelled')),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_id AS id, status, ts AS updated_at FROM w
