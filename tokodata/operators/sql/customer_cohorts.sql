-- Retention by month of first purchase.
WITH o AS (SELECT id, user_id, date_trunc('month', created_at)::DATE AS m FROM shop_orders
           WHERE status = 'completed' AND user_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT order_id, sum(price * quantity) AS revenue
      FROM (SELECT DISTINCT id, order_id, price, quantity FROM order_items) GROUP BY order_id),
f AS (SELECT user_id, min(m) AS c FROM o GROUP BY user_id),
s AS (SELECT c, count(*) AS size FROM f GROUP BY c)
SELECT f.c AS cohort_month, date_diff('month', f.c, o.m)::INT AS months_since, count(DISTINCT o.user_id) AS customers,
  count(*) AS orders, coalesce(sum(r.revenue), 0)::BIGINT AS revenue, count(DISTINCT o.user_id) / any_value(s.size) AS retention
FROM o JOIN f USING (user_id) JOIN s ON s.c = f.c LEFT JOIN r ON r.order_id = o.id GROUP BY f.c, months_since
