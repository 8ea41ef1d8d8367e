-- Rows the original constraints would refuse, per table and kind.
WITH x AS (
  SELECT 'shop_orders' AS table_name, 'null_id' AS violation, count(*) AS rows, 1 AS keys FROM shop_orders WHERE id IS NULL
  UNION ALL SELECT 'shop_orders', 'duplicate_id', coalesce(sum(n), 0), count(*) FROM (SELECT id, count(*) n FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'order_items', 'null_id', count(*), 1 FROM order_items WHERE id IS NULL
  UNION ALL SELECT 'order_items', 'duplicate_id', coalesce(sum(n), 0), count(*) FROM (SELECT id, count(*) n FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'order_items', 'null_order_id', count(*), 1 FROM order_items WHERE order_id IS NULL
  UNION ALL SELECT 'order_items', 'orphan_line', count(*), count(DISTINCT order_id) FROM order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL))
SELECT table_name, violation, CAST(rows AS BIGINT) AS rows, CAST(keys AS BIGINT) AS keys FROM x WHERE rows > 0
