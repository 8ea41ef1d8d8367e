-- Mean completed-line revenue per order with lines, per Monday-started week.
WITH s AS (
  SELECT DISTINCT l.id, l.order_id, CAST(date_trunc('week', o.created_at) AS DATE) AS week_start, l.price, l.quantity
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  WHERE o.created_at IS NOT NULL),
po AS (SELECT week_start, order_id, sum(price * quantity) AS rev FROM s GROUP BY 1, 2)
SELECT week_start, count(*) AS orders, coalesce(avg(rev), 0) AS average_value FROM po GROUP BY week_start
