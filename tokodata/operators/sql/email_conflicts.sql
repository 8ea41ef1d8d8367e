-- Requests whose email already belongs to an account (for edits, a different one).
WITH r AS (SELECT seq, action, id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM account_changes
           WHERE action IN ('register', 'signup', 'update', 'profile') AND regexp_replace(email, '^\s+|\s+$', '', 'g') <> ''),
a AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM accounts WHERE email IS NOT NULL)
SELECT r.seq, r.action, r.id, min(a.id) AS conflict_id
FROM r JOIN a ON a.ek = r.ek
WHERE r.action IN ('register', 'signup') OR r.id IS NULL OR a.id <> r.id
GROUP BY r.seq, r.action, r.id
