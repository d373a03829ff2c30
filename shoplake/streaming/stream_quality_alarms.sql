WITH hourly AS (
    SELECT date_trunc('hour', landed_at) AS landing_hour, count(*) AS row_count,
           count(*) FILTER (event_id IS NULL OR session_id IS NULL OR event_time IS NULL) AS incomplete_rows,
           100 * incomplete_rows > row_count AS in_alarm
    FROM raw_events GROUP BY landing_hour)
SELECT *, CASE WHEN in_alarm = lag(in_alarm, 1, false) OVER (ORDER BY landing_hour) THEN NULL
               WHEN in_alarm THEN 'raised' ELSE 'recovered' END AS transition
FROM hourly
