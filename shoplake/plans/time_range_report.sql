SELECT report_hour, coalesce(order_count, 0) AS order_count, coalesce(completed_orders, 0) AS completed_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue, coalesce(session_count, 0) AS session_count,
       coalesce(event_count, 0) AS event_count, coalesce(purchases, 0) AS purchases
FROM range(TIMESTAMP '2026-03-27 06:00:00', TIMESTAMP '2026-04-03 06:00:00', INTERVAL 1 HOUR) AS hours(report_hour)
LEFT JOIN (
    SELECT date_trunc('hour', order_date) AS report_hour, count(*) AS order_count,
           count(*) FILTER (order_status = 'completed') AS completed_orders,
           sum(total_amount) FILTER (order_status = 'completed') AS revenue
    FROM fact GROUP BY ALL) USING (report_hour)
LEFT JOIN (
    SELECT date_trunc('hour', event_time) AS report_hour, count(DISTINCT session_id) AS session_count,
           count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM first_events GROUP BY ALL) USING (report_hour)
