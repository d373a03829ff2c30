WITH erased AS (SELECT user_id FROM user_changes QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND op = 'D'),
session_rows AS (
    SELECT DISTINCT user_id, session_id, date_trunc('hour', event_time) AS session_hour, device, referrer
    FROM first_events)
SELECT 'users_scd2' AS table_name, user_id AS record_id, TIMESTAMP '2026-05-01' AS record_time, user_id, email,
       CAST(NULL AS DECIMAL(10,2)) AS amount
FROM batch_versions ANTI JOIN erased USING (user_id)
UNION ALL
SELECT 'sessions', session_id, session_hour, user_id, NULL, NULL FROM session_rows ANTI JOIN erased USING (user_id)
UNION ALL
SELECT 'fact_orders', order_id, order_date, CASE WHEN erased.user_id IS NULL THEN fact.user_id END,
       CASE WHEN erased.user_id IS NULL THEN user_email END, total_amount
FROM fact LEFT JOIN erased ON erased.user_id = fact.user_id
