SELECT order_id, live_orders.user_id, order_date, total_amount, order_status,
       name AS user_name, email AS user_email, status AS user_status, live_orders.changed_at
FROM live_orders LEFT JOIN live_users ON live_users.user_id = live_orders.user_id
