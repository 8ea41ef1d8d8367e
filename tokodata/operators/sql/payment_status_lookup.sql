-- Stored payment state of orders the gateway notified about.
SELECT id, order_number, customer_name, total, payment_method, status, payment_status, created_at
FROM shop_orders WHERE order_number IN (SELECT order_id FROM payment_notifications WHERE order_id IS NOT NULL)
