-- Customers and those created since 2024-05-12 (one month before 2024-06-12).
SELECT count(*) FILTER (WHERE role = 'user') AS customers,
  count(*) FILTER (WHERE role = 'user' AND CAST(created_at AS DATE) >= DATE '2024-05-12') AS new_customers
FROM accounts
