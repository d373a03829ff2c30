SELECT event_id, user_id, event_type, product_id, event_time, session_id, device, referrer, landed_at,
       count(*) OVER (PARTITION BY event_id) AS copies
FROM raw_events
WHERE event_id IS NOT NULL
QUALIFY copy_no = 1
