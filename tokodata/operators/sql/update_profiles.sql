-- Outcome of each customer profile change.
WITH r AS (SELECT seq, id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
             regexp_replace(email, '^\s+|\s+$', '', 'g') AS email, regexp_replace(phone, '^\s+|\s+$', '', 'g') AS phone
           FROM account_changes WHERE action = 'profile'),
e AS (SELECT r.*, coalesce(name, '') = '' AS nm, coalesce(email, '') = '' AS em,
        EXISTS (SELECT 1 FROM accounts a WHERE lower(regexp_replace(a.email, '^\s+|\s+$', '', 'g')) = lower(r.email)
                AND (r.id IS NULL OR a.id <> r.id)) AS taken,
        NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = r.id) AS unknown FROM r),
x AS (SELECT e.*, nullif(concat_ws(', ', CASE WHEN nm THEN 'name_required' END, CASE WHEN em THEN 'email_required' END,
        CASE WHEN NOT nm AND NOT em AND taken THEN 'email_taken' END,
        CASE WHEN unknown THEN 'unknown_account' END), '') AS errors FROM e)
SELECT seq, id, errors IS NULL AS accepted, errors,
  CASE WHEN errors IS NULL THEN name END AS name, CASE WHEN errors IS NULL THEN email END AS email,
  CASE WHEN errors IS NULL THEN nullif(phone, '') END AS phone
FROM x
