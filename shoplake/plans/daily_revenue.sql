SELECT CAST(order_date AS DATE) AS order_day, count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM fact
WHERE order_status = 'completed'
GROUP BY ALL
