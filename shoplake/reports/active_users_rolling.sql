SELECT report_day,
       count(DISTINCT user_id) FILTER (active_day = report_day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_day > report_day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM report_days
LEFT JOIN (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS active_day FROM timed_events)
    ON active_day BETWEEN report_day - 29 AND report_day
GROUP BY report_day
