-- Outcome of each checkout request: the first failed rule, or the accepted total and item count.
WITH c AS (
  SELECT *, list_filter(list_transform(items, lambda x:
      CASE WHEN coalesce(TRY_CAST(regexp_extract(x.price, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) <= 0 THEN 'price'
           WHEN coalesce(TRY_CAST(regexp_extract(x.quantity, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) <= 0 THEN 'quantity'
           WHEN x.name IS NULL THEN 'item_name' END), lambda e: e IS NOT NULL)[1] AS item_error
  FROM checkouts),
e AS (
  SELECT *, CASE
    WHEN name IS NULL OR name = '' OR phone IS NULL OR phone = '' OR address IS NULL OR address = ''
         OR items IS NULL OR len(items) = 0 THEN 'incomplete'
    WHEN NOT regexp_full_match(phone, '08[0-9]{8,13}') THEN 'phone'
    WHEN coalesce(TRY_CAST(regexp_extract(total, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) <= 0 THEN 'total'
    ELSE item_error END AS error
  FROM c)
SELECT seq, error IS NULL AS accepted, error,
  CASE WHEN error IS NULL THEN TRY_CAST(regexp_extract(total, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS total,
  CASE WHEN error IS NULL THEN CAST(len(items) AS INTEGER) END AS item_count
FROM e
