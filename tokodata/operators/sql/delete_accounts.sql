-- Outcome of each requested account deletion.
WITH r AS (SELECT DISTINCT id FROM account_changes WHERE action = 'delete' AND id IS NOT NULL),
f AS (SELECT r.id, EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.id) AS found,
             EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = r.id) AS owns FROM r)
SELECT id, found, found AND owns AS blocked, found AND NOT owns AS deleted FROM f
