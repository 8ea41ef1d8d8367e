-- Profiles of the accounts that lookups name, customers only.
SELECT k.user_id, a.id IS NOT NULL AS found, a.name, a.email, a.phone, a.role, a.created_at, a.updated_at
FROM (SELECT DISTINCT user_id FROM order_lookups WHERE user_id IS NOT NULL) k
LEFT JOIN accounts a ON a.id = k.user_id AND a.role = 'user'
