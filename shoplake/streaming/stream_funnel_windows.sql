SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start, referrer,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       purchases / nullif(views, 0) AS conversion
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM on_time_events)
GROUP BY window_start, referrer
