SELECT DISTINCT event_id, purchase.user_id, event_time, order_id, order_date
FROM on_time_events AS purchase
LEFT JOIN (SELECT * FROM order_feed
           WHERE op = 'I' AND order_date BETWEEN file_time - INTERVAL 2 HOUR AND file_time + INTERVAL 5 MINUTE) AS placed
    ON placed.user_id = purchase.user_id AND order_date BETWEEN event_time AND event_time + INTERVAL 10 MINUTE
WHERE event_type = 'purchase' AND purchase.user_id IS NOT NULL
