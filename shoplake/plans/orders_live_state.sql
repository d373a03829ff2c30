SELECT order_id, user_id, order_date, total_amount, order_status, changed_at, change_count
FROM live_orders JOIN (SELECT order_id, count(*) AS change_count FROM order_changes GROUP BY order_id) USING (order_id)
