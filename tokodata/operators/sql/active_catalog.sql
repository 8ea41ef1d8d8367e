-- The first ten active products by id.
SELECT id, name, description, price, image, category FROM products WHERE status = 'active' ORDER BY id LIMIT 10
