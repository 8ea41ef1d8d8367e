-- Account totals by status and role with shares.
WITH a AS (SELECT count(*) AS total, count(*) FILTER (WHERE status = 'active') AS active,
  count(*) FILTER (WHERE status = 'inactive') AS inactive, count(*) FILTER (WHERE role = 'admin') AS admins,
  count(*) FILTER (WHERE role = 'user') AS customers FROM accounts)
SELECT *, CASE WHEN total > 0 THEN customers * 100.0 / total ELSE 0.0 END AS customer_pct,
  CASE WHEN total > 0 THEN admins * 100.0 / total ELSE 0.0 END AS admin_pct,
  CASE WHEN total > 0 THEN active * 100.0 / total ELSE 0.0 END AS active_pct FROM a
