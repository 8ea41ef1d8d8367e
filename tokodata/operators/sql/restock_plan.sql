-- Each product's share of nine periods' units in the mean of the last three, against its stock.
WITH l AS (
  SELECT DISTINCT i.id, i.product_id, i.quantity, date_diff('day', DATE '2024-10-07', CAST(o.created_at AS DATE)) AS d
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id WHERE i.quantity > 0),
p AS (
  SELECT p.id AS product_id, coalesce(p.stock, 0) AS stock,
    CAST(coalesce(sum(quantity) FILTER (WHERE d BETWEEN -28 AND -1), 0) AS BIGINT) AS sold_before,
    CAST(coalesce(sum(quantity) FILTER (WHERE d BETWEEN 0 AND 27), 0) AS BIGINT) AS actual,
    coalesce(sum(quantity) FILTER (WHERE d BETWEEN -84 AND -1), 0) AS recent,
    coalesce(sum(quantity) FILTER (WHERE d BETWEEN -252 AND -1), 0) AS long
  FROM products p LEFT JOIN l ON l.product_id = p.id GROUP BY p.id, p.stock),
f AS (SELECT *, coalesce(long / nullif(sum(long) OVER (), 0) * sum(recent) OVER () / 3, 0) AS forecast FROM p)
SELECT product_id, stock, sold_before, forecast, actual, CAST(greatest(ceil(forecast - stock), 0) AS BIGINT) AS order_units FROM f
