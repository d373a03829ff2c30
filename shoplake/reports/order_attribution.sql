SELECT order_id, o.user_id, order_date, total_amount, count(event_id) AS touch_count,
       first(referrer ORDER BY event_time, event_id) AS first_referrer,
       last(referrer ORDER BY event_time, event_id) AS last_referrer, max(event_time) AS last_touch_time
FROM completed_orders AS o
LEFT JOIN (SELECT * FROM timed_events WHERE referrer IS NOT NULL) AS touch
    ON touch.user_id = o.user_id AND event_time BETWEEN order_date - INTERVAL 7 DAY AND order_date
GROUP BY order_id, o.user_id, order_date, total_amount
