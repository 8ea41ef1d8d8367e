-- Invoices of account-owned orders with lines and line subtotal.
WITH l AS (SELECT DISTINCT id, order_id, name, price, quantity FROM order_items),
g AS (SELECT order_id, list({'name': name, 'price': price, 'quantity': quantity} ORDER BY id) AS lines,
             CAST(sum(coalesce(price, 0) * coalesce(quantity, 0)) AS BIGINT) AS subtotal FROM l GROUP BY order_id)
SELECT o.id, o.order_number, o.created_at, a.name AS account_name, a.email AS account_email,
  coalesce(g.lines, []) AS lines, coalesce(g.subtotal, 0) AS subtotal, o.total
FROM shop_orders o JOIN accounts a ON a.id = o.user_id LEFT JOIN g ON g.order_id = o.id
