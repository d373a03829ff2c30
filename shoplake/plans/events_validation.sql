SELECT * FROM (
    SELECT * EXCLUDE (event_time, copy_no),
           CASE WHEN event_id IS NULL THEN 'missing_event_id'
                WHEN event_time IS NULL THEN 'bad_timestamp'
                WHEN event_time > landed_at + INTERVAL 5 MINUTE THEN 'future_timestamp'
                WHEN coalesce(event_type, '') NOT IN ('view', 'click', 'add_to_cart', 'purchase')
                    THEN 'unknown_event_type'
                WHEN session_id IS NULL THEN 'missing_session_id'
                WHEN coalesce(device, '') NOT IN ('desktop', 'mobile', 'tablet') THEN 'unknown_device' END AS reason
    FROM raw_events)
WHERE reason IS NOT NULL
