-- All orders and orders created on 2024-06-12.
SELECT count(*) AS all_orders, count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2024-06-12') AS today_orders FROM shop_orders
