WITH spelled AS (
    SELECT first(referrer ORDER BY event_time, event_id) AS referrer,
           first(device ORDER BY event_time, event_id) AS device,
           string_agg(CASE WHEN event_type IN ('view', 'click', 'add_to_cart', 'purchase') THEN event_type[1] ELSE '-' END,
                      '' ORDER BY event_time, event_id) AS steps
    FROM timed_events WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT referrer, device, count(*) AS sessions,
       count(*) FILTER (steps LIKE '%v%') AS viewed, count(*) FILTER (steps LIKE '%v%c%') AS clicked,
       count(*) FILTER (steps LIKE '%v%c%a%') AS carted, count(*) FILTER (steps LIKE '%v%c%a%p%') AS purchased
FROM spelled
GROUP BY ALL
