-- The ten newest orders that are not cancelled, with line counts.
WITH t AS (SELECT * FROM shop_orders WHERE status IS NOT NULL AND status <> 'cancelled'
           ORDER BY created_at DESC NULLS LAST, id LIMIT 10),
r AS (SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank, * FROM t)
SELECT rank, r.id, order_number, customer_name, total, status,
  (SELECT count(DISTINCT l.id) FROM order_items l WHERE l.order_id = r.id) AS line_count,
  strftime(created_at, '%-d %b %Y') AS date_label, strftime(created_at, '%H:%M') AS time_label
FROM r
