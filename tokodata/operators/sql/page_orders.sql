-- Page 3 (20 a page) of pending orders, newest first, with the count of all orders.
WITH r AS (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position, *
           FROM shop_orders WHERE status = 'pending')
SELECT position, id, order_number, customer_name, total, status, created_at,
  (SELECT count(*) FROM shop_orders) AS total_count
FROM r WHERE position BETWEEN 41 AND 60
