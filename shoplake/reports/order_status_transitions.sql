SELECT from_status, order_status AS to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(age) AS mean_hours, median(age) AS median_hours
FROM (SELECT *, lag(op) OVER feed AS from_op, lag(order_status) OVER feed AS from_status,
             (epoch_us(file_time) - epoch_us(order_date)) / 3.6e9 AS age
      FROM order_changes WINDOW feed AS (PARTITION BY order_id ORDER BY seq))
WHERE op <> 'D' AND from_op <> 'D' AND from_status IS DISTINCT FROM order_status
GROUP BY ALL
