-- Accounts newest first with an active flag.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS position,
  id, name, email, phone, role, status, coalesce(status = 'active', false) AS is_active, created_at FROM accounts
