-- Active Makanan products matching 'keju'.
SELECT id, name, price, category, status FROM products WHERE status = 'active' AND category = 'Makanan' AND (
  coalesce(contains(lower(name), 'keju'), false) OR coalesce(contains(lower(description), 'keju'), false)
  OR coalesce(contains(lower(category), 'keju'), false))
