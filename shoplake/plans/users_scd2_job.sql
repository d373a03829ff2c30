SELECT user_id, name, email, address, status, created_at, TIMESTAMP '2026-05-01' AS effective_date,
       CASE WHEN NOT is_current THEN TIMESTAMP '2026-05-01' END AS expiration_date, is_current
FROM batch_versions
