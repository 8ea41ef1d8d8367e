-- Five best sellers by units per Monday-started week, ties to the lower product id.
WITH c AS (
  SELECT DISTINCT l.id, CAST(date_trunc('week', o.created_at) AS DATE) AS week_start, l.product_id, l.price, l.quantity, p.unit_cost
  FROM order_items l JOIN shop_orders o ON o.id = l.order_id AND o.status = 'completed'
  JOIN products p ON p.id = l.product_id
  WHERE o.created_at IS NOT NULL),
a AS (
  SELECT week_start, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(price * quantity), 0) AS BIGINT) AS revenue,
    CAST(coalesce(sum((price - unit_cost) * quantity), 0) AS BIGINT) AS profit
  FROM c GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_id) AS INTEGER) AS rank FROM a)
SELECT week_start, rank, r.product_id, p.name, units, revenue, profit
FROM r JOIN products p ON p.id = r.product_id WHERE rank <= 5
