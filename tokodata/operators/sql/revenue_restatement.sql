-- Months that orders enter or leave by the latest valid status change, with their figures before and after.
WITH c AS (
  SELECT order_id, status FROM order_actions
  WHERE action = 'status' AND status IN ('pending', 'confirmed', 'processing', 'completed', 'cancelled')
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
o AS (
  SELECT o.id, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
    coalesce(o.status = 'completed', false) AS before,
    CASE WHEN c.order_id IS NULL THEN coalesce(o.status = 'completed', false) ELSE c.status = 'completed' END AS after
  FROM shop_orders o LEFT JOIN c ON c.order_id = o.id WHERE o.created_at IS NOT NULL),
m AS (
  SELECT month, count(*) FILTER (WHERE after AND NOT before) AS orders_in, count(*) FILTER (WHERE before AND NOT after) AS orders_out
  FROM o GROUP BY month HAVING orders_in + orders_out > 0),
l AS (
  SELECT DISTINCT i.id, o.month, o.before, o.after, i.price * i.quantity AS revenue, (i.price - p.unit_cost) * i.quantity AS profit
  FROM order_items i JOIN o ON o.id = i.order_id JOIN products p ON p.id = i.product_id)
SELECT m.month, m.orders_in, m.orders_out,
  CAST(coalesce(sum(revenue) FILTER (WHERE before), 0) AS BIGINT) AS revenue_before,
  CAST(coalesce(sum(revenue) FILTER (WHERE after), 0) AS BIGINT) AS revenue_after,
  CAST(coalesce(sum(profit) FILTER (WHERE before), 0) AS BIGINT) AS profit_before,
  CAST(coalesce(sum(profit) FILTER (WHERE after), 0) AS BIGINT) AS profit_after
FROM m LEFT JOIN l USING (month) GROUP BY 1, 2, 3
