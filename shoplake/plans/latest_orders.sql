SELECT DISTINCT order_id, user_id, order_date, total_amount, order_status FROM fact
