SELECT is_current, count(*) AS version_count, count(DISTINCT user_id) AS user_count
FROM batch_versions
GROUP BY is_current
