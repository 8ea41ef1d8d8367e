-- Per customer account: lifetime orders by status and completed-line spend.
WITH c AS (
  SELECT a.id AS user_id, count(o.id) AS total_orders,
    count(o.id) FILTER (WHERE o.status = 'completed') AS completed,
    count(o.id) FILTER (WHERE o.status = 'processing') AS processing,
    count(o.id) FILTER (WHERE o.status = 'pending') AS pending,
    count(o.id) FILTER (WHERE o.status = 'cancelled') AS cancelled
  FROM accounts a LEFT JOIN shop_orders o ON o.user_id = a.id WHERE a.role = 'user' GROUP BY a.id),
s AS (
  SELECT o.user_id, CAST(sum(x.price * x.quantity) AS BIGINT) AS spend
  FROM (SELECT DISTINCT * FROM order_items) x JOIN shop_orders o ON o.id = x.order_id AND o.status = 'completed'
  GROUP BY o.user_id)
SELECT c.*, coalesce(s.spend, 0) AS spend FROM c LEFT JOIN s ON s.user_id = c.user_id
