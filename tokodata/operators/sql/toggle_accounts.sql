-- Final status and role of toggled accounts.
WITH t AS (SELECT id, count(*) FILTER (WHERE action = 'toggle_status') AS st, count(*) FILTER (WHERE action = 'toggle_role') AS rt
           FROM account_changes WHERE action IN ('toggle_status', 'toggle_role') AND id IS NOT NULL GROUP BY id)
SELECT a.id,
  CASE WHEN st = 0 THEN a.status WHEN st % 2 = 1 THEN (CASE WHEN a.status = 'active' THEN 'inactive' ELSE 'active' END)
       ELSE (CASE WHEN a.status = 'active' THEN 'active' ELSE 'inactive' END) END AS status,
  CASE WHEN rt = 0 THEN a.role WHEN rt % 2 = 1 THEN (CASE WHEN a.role = 'admin' THEN 'user' ELSE 'admin' END)
       ELSE (CASE WHEN a.role = 'admin' THEN 'admin' ELSE 'user' END) END AS role,
  st AS status_toggles, rt AS role_toggles
FROM accounts a JOIN t ON t.id = a.id
