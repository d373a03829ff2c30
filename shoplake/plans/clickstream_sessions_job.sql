SELECT user_id, session_id, date_trunc('hour', event_time) AS session_hour, device, referrer,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'view') AS views
FROM first_events
GROUP BY ALL
