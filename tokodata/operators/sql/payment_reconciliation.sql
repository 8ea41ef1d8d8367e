-- The order book against the last notification per order number.
WITH l AS (SELECT order_id AS num, arg_max(struct_pack(s := transaction_status, f := fraud_status, g := gross_amount), seq) AS x
           FROM payment_notifications WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY order_id),
g AS (SELECT num, CASE WHEN x.s = 'settlement' OR (x.s = 'capture' AND coalesce(x.f, '') IN ('accept', '')) THEN 'paid'
                       WHEN x.s IN ('deny', 'expire', 'cancel') THEN x.s ELSE 'pending' END AS st,
        try_cast(x.g AS DECIMAL(18, 2)) AS amount FROM l),
j AS (SELECT coalesce(o.order_number, g.num) AS order_number, o.id, coalesce(g.st, 'none') AS st, g.amount, o.total,
        coalesce(o.payment_status = 'paid', false) AS rec
      FROM shop_orders o FULL JOIN g ON g.num = o.order_number WHERE g.num IS NOT NULL OR o.payment_method = 'midtrans')
SELECT order_number, id, st AS gateway_state, CASE WHEN st = 'paid' THEN amount END AS paid_amount, total,
  CASE WHEN id IS NULL THEN 'unknown_order' WHEN st = 'paid' AND NOT rec THEN 'not_recorded' WHEN rec AND st <> 'paid' THEN 'not_paid'
       WHEN st = 'paid' AND coalesce(amount <> total, true) THEN 'wrong_amount' ELSE 'ok' END AS finding
FROM j
