-- Distinct lines of completed orders, with or without a product.
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.id AS line_id, l.order_id, o.user_id, o.created_at, l.product_id, l.price, l.quantity,
       l.price * l.quantity AS revenue
FROM lines l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
