-- Outcome of each requested product deletion.
WITH r AS (SELECT DISTINCT id FROM product_changes WHERE action = 'delete' AND id IS NOT NULL),
f AS (SELECT r.id, EXISTS (SELECT 1 FROM products p WHERE p.id = r.id) AS found,
             EXISTS (SELECT 1 FROM order_items l WHERE l.product_id = r.id) AS used FROM r)
SELECT id, found, found AND NOT used AS deleted, found AND used AS blocked FROM f
