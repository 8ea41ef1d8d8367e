-- Active products whose name, description or category contains 'balado'.
SELECT id, name, price, category FROM products WHERE status = 'active' AND (
  coalesce(contains(lower(name), 'balado'), false) OR coalesce(contains(lower(description), 'balado'), false)
  OR coalesce(contains(lower(category), 'balado'), false))
