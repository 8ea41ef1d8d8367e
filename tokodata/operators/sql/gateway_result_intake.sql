-- Orders after their latest token reply.
WITH w AS (SELECT * FROM gateway_results QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY seq DESC) = 1)
SELECT o.id, o.order_number,
  CASE WHEN w.token IS NOT NULL AND w.token <> '' THEN o.payment_method ELSE 'COD' END AS payment_method,
  CASE WHEN w.token IS NOT NULL AND w.token <> '' THEN w.token ELSE o.payment_token END AS payment_token,
  CASE WHEN w.token IS NOT NULL AND w.token <> '' THEN o.order_number ELSE o.gateway_order_id END AS gateway_order_id,
  CASE WHEN w.token IS NOT NULL AND w.token <> '' THEN o.notes
       ELSE coalesce(o.notes, '') || ' | Midtrans error: ' || left(coalesce(w.error, ''), 200) END AS notes
FROM shop_orders o JOIN w ON w.order_number = o.order_number
