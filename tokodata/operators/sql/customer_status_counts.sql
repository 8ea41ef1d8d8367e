-- Per account: orders created 2024-01-01 to 2024-06-30 inclusive, by status.
WITH o AS (SELECT * FROM shop_orders WHERE user_id IS NOT NULL
             AND CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')
SELECT a.id AS user_id, count(o.id) AS total,
  count(o.id) FILTER (WHERE o.status = 'pending') AS pending,
  count(o.id) FILTER (WHERE o.status = 'confirmed') AS confirmed,
  count(o.id) FILTER (WHERE o.status = 'processing') AS processing,
  count(o.id) FILTER (WHERE o.status = 'completed') AS completed,
  count(o.id) FILTER (WHERE o.status = 'cancelled') AS cancelled
FROM accounts a LEFT JOIN o ON o.user_id = a.id GROUP BY a.id
