-- Outcome of registrations and sign-ups: missing, email_taken, duplicate.
WITH r AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek,
             name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' OR email IS NULL
               OR regexp_replace(email, '^\s+|\s+$', '', 'g') = '' AS missing
           FROM account_changes WHERE action IN ('register', 'signup')),
t AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS ek FROM accounts WHERE email IS NOT NULL),
c AS (SELECT r.*, t.ek IS NOT NULL AS taken FROM r LEFT JOIN t ON t.ek = r.ek),
f AS (SELECT ek, min(seq) AS first_seq FROM c WHERE NOT missing AND NOT taken GROUP BY ek),
o AS (SELECT c.*, CASE WHEN missing THEN 'missing' WHEN taken THEN 'email_taken'
                      WHEN c.seq <> f.first_seq THEN 'duplicate' END AS reason
      FROM c LEFT JOIN f ON f.ek = c.ek)
SELECT seq, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN regexp_replace(name, '^\s+|\s+$', '', 'g') END AS name,
  CASE WHEN reason IS NULL THEN regexp_replace(email, '^\s+|\s+$', '', 'g') END AS email,
  CASE WHEN reason IS NULL THEN (CASE WHEN action = 'signup' OR role IS NULL OR role = '' THEN 'user' ELSE role END) END AS role,
  CASE WHEN reason IS NULL THEN (CASE WHEN action = 'signup' OR status IS NULL OR status = '' THEN 'active' ELSE status END) END AS status,
  CASE WHEN reason IS NULL THEN nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') END AS phone
FROM o
