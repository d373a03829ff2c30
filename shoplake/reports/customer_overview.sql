WITH bought AS (
    SELECT user_id, count(*) AS n, sum(total_amount) AS spent, max(order_date) AS last_order_date
    FROM completed_orders GROUP BY user_id),
browsed AS (
    SELECT user_id, count(*) AS n, count(DISTINCT session_id) AS sessions, max(event_time) AS last_seen
    FROM timed_events GROUP BY user_id)
SELECT user_id, status, coalesce(bought.n, 0) AS completed_orders,
       CAST(coalesce(spent, 0) AS DECIMAL(20,2)) AS lifetime_value, last_order_date,
       coalesce(browsed.n, 0) AS event_count, coalesce(sessions, 0) AS session_count, last_seen,
       CAST(1 + 5 * (rank() OVER (ORDER BY coalesce(spent, 0)) - 1) // count(*) OVER () AS INT) AS value_quintile
FROM live_users LEFT JOIN bought USING (user_id) LEFT JOIN browsed USING (user_id)
