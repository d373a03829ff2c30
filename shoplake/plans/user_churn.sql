SELECT status, count(*) AS user_count, count(*) / (SELECT count(*) FROM batch_versions WHERE is_current) AS share,
       coalesce(status IN ('inactive', 'suspended'), false) AS churned
FROM batch_versions
WHERE is_current
GROUP BY status
