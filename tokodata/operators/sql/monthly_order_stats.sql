-- Per calendar month of the order history, empty months included.
WITH m AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, * FROM shop_orders WHERE created_at IS NOT NULL),
sp AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m),
a AS (SELECT month_start, count(*) AS orders, count(*) FILTER (WHERE status = 'pending') AS pending,
             CAST(sum(total) AS BIGINT) AS total_sum, avg(total) AS total_avg FROM m GROUP BY 1)
SELECT sp.month_start, coalesce(a.orders, 0) AS orders, coalesce(a.pending, 0) AS pending, a.total_sum, a.total_avg
FROM sp LEFT JOIN a ON a.month_start = sp.month_start
