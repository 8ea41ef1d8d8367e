-- Each lookup's own order with the lowest id, by id or else by number.
WITH m AS (SELECT l.seq, min(o.id) AS id FROM order_lookups l JOIN shop_orders o ON o.user_id = l.user_id
             AND (o.id = l.order_id OR (l.order_id IS NULL AND o.order_number = l.order_number)) GROUP BY l.seq)
SELECT l.seq, o.id IS NOT NULL AS found, o.id, o.order_number, o.status, o.payment_status, o.total, o.created_at
FROM order_lookups l LEFT JOIN m ON m.seq = l.seq LEFT JOIN shop_orders o ON o.id = m.id
