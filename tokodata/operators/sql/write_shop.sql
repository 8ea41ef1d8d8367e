-- Rows and ids per table and month of the order.
SELECT 'products' AS table_name, CAST(NULL AS DATE) AS order_month, count(*) AS rows, count(DISTINCT id) AS ids FROM products
UNION ALL SELECT 'accounts', NULL, count(*), count(DISTINCT id) FROM accounts
UNION ALL SELECT 'shop_orders', date_trunc('month', created_at)::DATE AS m, count(*), count(DISTINCT id) FROM shop_orders GROUP BY m
UNION ALL SELECT 'order_items', date_trunc('month', o.created_at)::DATE AS m, count(*), count(DISTINCT i.id)
FROM order_items i LEFT JOIN shop_orders o ON o.id = i.order_id GROUP BY m
