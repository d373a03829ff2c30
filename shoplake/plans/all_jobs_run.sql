SELECT 1 AS step, 'users' AS job, 'load_rows' AS metric, count(*) AS row_count FROM users_load
UNION ALL SELECT 1, 'users', 'change_rows', count(*) FROM users_cdc
UNION ALL SELECT 1, 'users', 'current_versions', count(*) FROM batch_versions WHERE is_current
UNION ALL SELECT 1, 'users', 'closed_versions', count(*) FROM batch_versions WHERE NOT is_current
UNION ALL SELECT 2, 'sessions', 'raw_events', count(*) FROM click_events
UNION ALL SELECT 2, 'sessions', 'deduplicated_events', count(*) FROM first_events
UNION ALL SELECT 2, 'sessions', 'session_rows', count(*)
          FROM (SELECT DISTINCT user_id, session_id, date_trunc('hour', event_time), device, referrer FROM first_events)
UNION ALL SELECT 3, 'orders', 'load_rows', count(*) FROM orders_load
UNION ALL SELECT 3, 'orders', 'change_rows', count(*) FROM orders_cdc
UNION ALL SELECT 3, 'orders', 'deduplicated_orders', count(DISTINCT order_id) FROM order_feed WHERE op <> 'D'
UNION ALL SELECT 3, 'orders', 'current_users', count(*) FROM batch_versions WHERE is_current
UNION ALL SELECT 3, 'orders', 'fact_rows', count(*) FROM fact
