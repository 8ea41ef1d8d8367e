-- Status of toggled products before and after their toggles.
WITH t AS (SELECT id, count(*) AS toggles FROM product_changes WHERE action = 'toggle' AND id IS NOT NULL GROUP BY id)
SELECT p.id, p.status AS status_before,
  CASE WHEN t.toggles % 2 = 1 THEN (CASE WHEN p.status = 'active' THEN 'inactive' ELSE 'active' END)
       ELSE (CASE WHEN p.status = 'active' THEN 'active' ELSE 'inactive' END) END AS status_after,
  t.toggles
FROM products p JOIN t ON t.id = p.id
