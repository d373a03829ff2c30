WITH refreshes(refresh_no, until) AS (VALUES (1, TIMESTAMP '2026-04-01'), (2, TIMESTAMP 'infinity')),
runs AS (
    SELECT *, CASE WHEN changed_at < '2026-04-01' THEN 1 ELSE 2 END AS run, strpos('IUD', op) AS phase FROM user_changes),
versions AS (
    SELECT refresh_no, user_id, status, [DATE '2026-04-01', DATE '2026-05-01'][run] AS day,
           NOT EXISTS (FROM runs AS later
                       WHERE later.user_id = added.user_id AND later.op <> 'I' AND later.run <= refresh_no
                         AND (later.run, later.phase) > (added.run, added.phase)) AS is_current
    FROM (FROM runs QUALIFY op = 'I' OR (op = 'U' AND seq = max(seq) OVER (PARTITION BY user_id, run, op))) AS added
    JOIN refreshes ON run <= refresh_no),
sessions AS (
    SELECT DISTINCT refresh_no, user_id, session_id, date_trunc('hour', event_time) AS hour, device, referrer
    FROM first_events JOIN refreshes ON landed_at < until),
facts AS (
    SELECT refresh_no, CAST(order_date AS DATE) AS day, order_status
    FROM (FROM order_feed JOIN refreshes ON changed_at < until WHERE op <> 'D'
          QUALIFY row_number() OVER (PARTITION BY refresh_no, order_id ORDER BY order_date DESC NULLS LAST, seq DESC) = 1)
    LEFT JOIN (FROM versions WHERE is_current) USING (refresh_no, user_id)),
view_rows AS (
    SELECT refresh_no, 'daily_revenue' AS object_name, CAST(day AS VARCHAR) FROM facts WHERE order_status = 'completed'
    UNION SELECT refresh_no, 'user_churn', status FROM versions WHERE is_current
    UNION SELECT refresh_no, 'conversion_funnel', referrer FROM sessions)
SELECT refresh_no, 'users_scd2' AS object_name, day AS partition_day, count(*) AS row_count FROM versions GROUP BY ALL
UNION ALL SELECT refresh_no, 'sessions', CAST(hour AS DATE), count(*) FROM sessions GROUP BY ALL
UNION ALL SELECT refresh_no, 'fact_orders', day, count(*) FROM facts GROUP BY ALL
UNION ALL
SELECT refresh_no, name, NULL, (SELECT count(*) FROM view_rows WHERE object_name = name AND refresh_no = views.refresh_no)
FROM (SELECT refresh_no, unnest(['daily_revenue', 'user_churn', 'conversion_funnel']) AS name FROM refreshes) AS views
