-- Payment log rows for notifications that name an order; duplicates stay.
SELECT seq, ts, order_id AS order_number, coalesce(nullif(payment_type, ''), 'unknown') AS payment_method,
  CASE WHEN gross_amount IS NULL OR gross_amount = '' THEN CAST(0 AS DECIMAL(18,2)) ELSE TRY_CAST(gross_amount AS DECIMAL(18,2)) END AS amount,
  transaction_status AS status, coalesce(nullif(transaction_id, ''), 'unknown') AS transaction_id,
  to_json({'order_id': order_id, 'transaction_status': transaction_status, 'fraud_status': fraud_status,
           'payment_type': payment_type, 'gross_amount': gross_amount, 'transaction_id': transaction_id}) AS response_data
FROM payment_notifications WHERE order_id IS NOT NULL AND order_id <> ''
