-- New payment state of orders whose number has a notification; the highest seq wins.
WITH w AS (SELECT * FROM payment_notifications WHERE order_id IS NOT NULL AND order_id <> ''
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT o.id, o.order_number,
  CASE WHEN transaction_status = 'capture' AND (fraud_status IS NULL OR fraud_status IN ('', 'accept')) THEN 'completed'
       WHEN transaction_status = 'capture' THEN 'challenge' WHEN transaction_status = 'settlement' THEN 'completed'
       WHEN transaction_status IN ('deny', 'expire', 'cancel') THEN 'cancelled' ELSE 'pending' END AS status,
  CASE WHEN transaction_status = 'capture' AND (fraud_status IS NULL OR fraud_status IN ('', 'accept')) THEN 'paid'
       WHEN transaction_status = 'capture' THEN 'pending' WHEN transaction_status = 'settlement' THEN 'paid'
       WHEN transaction_status IN ('deny', 'expire', 'cancel') THEN transaction_status ELSE 'pending' END AS payment_status,
  nullif(w.transaction_id, '') AS gateway_transaction_id, w.ts AS updated_at
FROM shop_orders o JOIN w ON w.order_id = o.order_number
