-- Orders for keys from the action feed (ids) and gateway replies (numbers).
WITH k AS (SELECT DISTINCT key FROM (
  SELECT CAST(order_id AS VARCHAR) AS key FROM order_actions UNION ALL SELECT order_number FROM gateway_results)
  WHERE key IS NOT NULL)
SELECT k.key, o.id, o.order_number, o.user_id, o.status, o.total
FROM k JOIN shop_orders o ON (regexp_full_match(k.key, '[0-9]+') AND o.id = TRY_CAST(k.key AS BIGINT))
  OR (NOT regexp_full_match(k.key, '[0-9]+') AND o.order_number = k.key)
