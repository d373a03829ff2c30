WITH totals AS (SELECT CAST(order_date AS DATE) AS order_day, sum(total_amount) AS total FROM completed_orders GROUP BY ALL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM totals),
series AS (SELECT order_day, CAST(coalesce(total, 0) AS DECIMAL(20,2)) AS revenue FROM calendar LEFT JOIN totals USING (order_day))
SELECT *, CAST(sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING) AS DECIMAL(20,2)) AS revenue_7d,
       CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', order_day) ORDER BY order_day) AS DECIMAL(20,2))
           AS month_to_date,
       CAST(revenue - lag(revenue, 7) OVER (ORDER BY order_day) AS DOUBLE)
           / CAST(nullif(lag(revenue, 7) OVER (ORDER BY order_day), 0) AS DOUBLE) AS weekly_change
FROM series
