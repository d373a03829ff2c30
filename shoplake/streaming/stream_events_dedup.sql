SELECT event_id, user_id, event_type, product_id, event_time, session_id, device, referrer, landed_at
FROM first_events
WHERE event_id IS NOT NULL
