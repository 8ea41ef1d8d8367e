-- Five best sellers of the shop week of 2024-06-12.
WITH w AS (SELECT CAST(date_trunc('week', DATE '2024-01-01') AS DATE) + 7 * 23 AS ws),
c AS (
  SELECT DISTINCT l.id, l.product_id, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id, w
  WHERE CAST(o.created_at AS DATE) BETWEEN ws AND ws + 6),
a AS (SELECT product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
        CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
        CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS profit FROM c GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, * FROM a)
SELECT rank, r.product_id, p.name, units, revenue, profit FROM r JOIN products p ON p.id = r.product_id WHERE rank <= 5
