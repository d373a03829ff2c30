WITH counted AS (
    SELECT user_id, event_time,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS n
    FROM timed_events WHERE user_id IS NOT NULL)
SELECT user_id, max(n) AS peak_events, first(event_time ORDER BY n DESC, event_time) AS peak_time,
       count(*) AS event_count, count(*) / (SELECT count(*) FROM counted) AS traffic_share
FROM counted
GROUP BY user_id
HAVING max(n) >= 20
