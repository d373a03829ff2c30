SELECT user_id, name, email, status, TIMESTAMP '2026-05-01' AS effective_date, is_current
FROM batch_versions
WHERE is_current
ORDER BY ALL NULLS FIRST
LIMIT 5
