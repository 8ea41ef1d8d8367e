-- Accounts after their latest accepted admin edit (snapshot email checks, first claimant wins).
WITH a AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM accounts
           WHERE email IS NOT NULL),
e AS (SELECT c.*, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek
      FROM account_changes c WHERE action = 'update' AND id IN (SELECT id FROM accounts)),
t AS (SELECT e.*, coalesce(EXISTS (SELECT 1 FROM a WHERE a.ek = e.ek AND a.id <> e.id), false) AS taken FROM e),
cl AS (SELECT ek, arg_min(id, seq) AS claimant FROM t WHERE NOT taken AND ek IS NOT NULL GROUP BY ek),
ok AS (SELECT t.* FROM t LEFT JOIN cl ON cl.ek = t.ek WHERE NOT taken AND (cl.claimant IS NULL OR cl.claimant = t.id)),
w AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email,
  regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone, regexp_replace(role, '^\s+|\s+$', '', 'g') AS role,
  CASE WHEN status IS NULL OR status = '' THEN 'active' ELSE status END AS status,
  ts AS updated_at
FROM w
