-- Distinct lines of completed orders whose product exists, with current cost.
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT l.id AS line_id, l.order_id, o.created_at, l.product_id, l.price, l.quantity,
       p.unit_cost, l.price * l.quantity AS revenue, p.unit_cost * l.quantity AS cost,
       (l.price - p.unit_cost) * l.quantity AS gross_profit
FROM lines l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
JOIN products p ON p.id = l.product_id
