WITH buyer_news AS (SELECT user_id, max(file_time) AS file_time FROM user_changes GROUP BY user_id)
SELECT order_id, live_orders.user_id, order_date, total_amount, order_status,
       name AS user_name, email AS user_email, status AS user_status,
       CASE WHEN greatest(live_orders.file_time, buyer_news.file_time) IS NULL THEN 1
            WHEN greatest(live_orders.file_time, buyer_news.file_time) < '2026-03-01' THEN 2
            WHEN greatest(live_orders.file_time, buyer_news.file_time) < '2026-04-01' THEN 3
            ELSE 4 END AS last_run
FROM live_orders
LEFT JOIN live_users ON live_users.user_id = live_orders.user_id
LEFT JOIN buyer_news ON buyer_news.user_id = live_orders.user_id
