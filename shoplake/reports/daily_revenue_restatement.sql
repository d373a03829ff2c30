WITH states AS (
    SELECT true AS old, * FROM order_changes WHERE file_time IS NULL OR file_time < '2026-04-01'
    QUALIFY seq = max(seq) OVER (PARTITION BY order_id) AND op <> 'D'
    UNION ALL
    SELECT false, * FROM live_orders)
SELECT CAST(order_date AS DATE) AS order_day,
       count(*) FILTER (old) AS orders_then, count(*) FILTER (NOT old) AS orders_now,
       CAST(coalesce(sum(total_amount) FILTER (old), 0) AS DECIMAL(20,2)) AS revenue_then,
       CAST(coalesce(sum(total_amount) FILTER (NOT old), 0) AS DECIMAL(20,2)) AS revenue_now,
       CAST(revenue_now - revenue_then AS DECIMAL(20,2)) AS revenue_change
FROM states
WHERE order_status = 'completed' AND order_date < '2026-04-01'
GROUP BY order_day
HAVING orders_then <> orders_now OR revenue_then <> revenue_now
