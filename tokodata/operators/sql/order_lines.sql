-- Every distinct line with display name, image, subtotal and position in its order.
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT l.id AS line_id, l.order_id,
  CAST(row_number() OVER (PARTITION BY l.order_id ORDER BY l.created_at NULLS LAST, l.id) AS INTEGER) AS line_no,
  l.product_id, coalesce(nullif(l.name, ''), p.name) AS display_name, p.image, l.price, l.quantity,
  l.price * l.quantity AS subtotal
FROM l LEFT JOIN products p ON p.id = l.product_id
