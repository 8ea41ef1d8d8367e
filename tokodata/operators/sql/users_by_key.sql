-- Lowest-id account per email named in the change feed, ignoring case and spaces.
WITH k AS (SELECT DISTINCT email AS key FROM account_changes WHERE email IS NOT NULL),
a AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM accounts WHERE email IS NOT NULL),
b AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY ek ORDER BY id) = 1)
SELECT k.key, b.id IS NOT NULL AS found, b.id, b.name, b.email, b.role, b.status
FROM k LEFT JOIN b ON b.ek = lower(regexp_replace(k.key, '^\s+|\s+$', '', 'g'))
