SELECT op, user_id, name, email, address, created_text AS created_at, status, file_time, row_no
FROM user_feed
WHERE file_time >= '2026-04-01'
