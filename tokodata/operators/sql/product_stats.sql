-- Catalogue counts and summed list prices.
SELECT count(*) AS product_count, count(*) FILTER (WHERE status = 'active') AS active_count,
  CAST(coalesce(sum(price), 0) AS BIGINT) AS price_sum FROM products
