-- Pending orders whose number, customer name or phone contains 'nur'.
SELECT id, order_number, customer_name, status, total, created_at FROM shop_orders
WHERE status = 'pending' AND (coalesce(contains(lower(order_number), 'nur'), false)
  OR coalesce(contains(lower(customer_name), 'nur'), false) OR coalesce(contains(lower(customer_phone), 'nur'), false))
