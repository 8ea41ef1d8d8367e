-- One document per order with account email, ORD code and lines sorted by id.
WITH l AS (SELECT DISTINCT id, order_id, product_id, name, price, quantity FROM order_items),
g AS (SELECT order_id, list({'id': id, 'product_id': product_id, 'name': name, 'price': price, 'quantity': quantity} ORDER BY id) AS items
      FROM l GROUP BY order_id)
SELECT o.id, 'ORD-' || CASE WHEN length(CAST(o.id AS VARCHAR)) < 3 THEN lpad(CAST(o.id AS VARCHAR), 3, '0') ELSE CAST(o.id AS VARCHAR) END AS code,
  o.order_number, o.user_id, a.email, o.customer_name, o.status, o.total, o.created_at,
  coalesce(g.items, []) AS items
FROM shop_orders o LEFT JOIN accounts a ON a.id = o.user_id LEFT JOIN g ON g.order_id = o.id
