-- Products for the ids named in the change feed.
WITH k AS (SELECT DISTINCT id FROM product_changes WHERE id IS NOT NULL)
SELECT k.id, p.id IS NOT NULL AS found, p.name, p.price, p.unit_cost, p.stock, p.category, p.status
FROM k LEFT JOIN products p ON p.id = k.id
