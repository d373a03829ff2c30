WITH flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true) AS starts_visit
    FROM timed_events WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, event_id)),
numbered AS (
    SELECT *, count(*) FILTER (starts_visit) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit_no
    FROM flagged)
SELECT user_id, visit_no, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT product_id) AS product_count,
       max(referrer) FILTER (starts_visit) AS entry_referrer
FROM numbered
GROUP BY user_id, visit_no
