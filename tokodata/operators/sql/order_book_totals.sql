-- All-time order book totals, every status.
SELECT count(*) AS all_orders, count(*) FILTER (WHERE status = 'pending') AS pending,
  count(*) FILTER (WHERE status = 'completed') AS completed, CAST(coalesce(sum(total), 0) AS BIGINT) AS total_sum
FROM shop_orders
