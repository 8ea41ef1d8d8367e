-- Payment readiness of every order.
SELECT id, payment_method, payment_status,
  CASE WHEN payment_method = 'COD' THEN 'cod' WHEN payment_token IS NULL OR payment_token = '' THEN 'missing_token' ELSE 'ready' END AS readiness
FROM shop_orders
