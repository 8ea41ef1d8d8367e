-- Outcome of each cancellation: the first well-formed request on a pending order wins.
WITH r AS (SELECT a.seq, a.order_id, a.action, a.user_id, a.reason, o.user_id AS owner, o.status AS ostatus, o.id AS oid
           FROM order_actions a LEFT JOIN shop_orders o ON o.id = a.order_id WHERE a.action IN ('cancel', 'cancel_reason')),
e AS (SELECT *, coalesce(oid IS NOT NULL AND user_id IS NOT NULL AND user_id = owner AND ostatus = 'pending'
        AND (action = 'cancel' OR regexp_replace(coalesce(reason, ''), '^\s+|\s+$', '', 'g') <> ''), false) AS ok FROM r),
f AS (SELECT order_id, min(seq) AS first_seq FROM e WHERE ok GROUP BY order_id)
SELECT e.seq, e.order_id, coalesce(e.seq = f.first_seq, false) AS accepted FROM e LEFT JOIN f ON f.order_id = e.order_id
