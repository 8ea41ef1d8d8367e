-- Accounts whose name, email or phone contains 'gun'.
SELECT id, name, email, role, status FROM accounts WHERE
  coalesce(contains(lower(name), 'gun'), false) OR coalesce(contains(lower(email), 'gun'), false)
  OR coalesce(contains(lower(phone), 'gun'), false)
