-- Catalogue listing, newest first with NULL creation last.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position,
  id, name, description, price, image, category, status, created_at, updated_at FROM products
