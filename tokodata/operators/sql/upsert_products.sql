-- Existing products after their latest update request.
WITH u AS (SELECT * FROM product_changes WHERE action = 'update' AND id IN (SELECT id FROM products)),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT w.id, w.name, w.description, w.price,
  CASE WHEN w.image IS NULL OR w.image = '' THEN '/images/default-product.jpg' ELSE w.image END AS image,
  w.category, w.status, p.unit_cost, p.stock, w.ts AS updated_at
FROM w JOIN products p ON p.id = w.id
