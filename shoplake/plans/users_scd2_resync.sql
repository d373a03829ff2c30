WITH reload AS (
    SELECT user_id, name, email, address, status, times.time AS created_at
    FROM users_reload LEFT JOIN times ON times.text = users_reload.created_at),
unchanged AS (
    SELECT user_id, name, email, address, status, created_at FROM user_versions WHERE is_current
    INTERSECT SELECT * FROM reload),
merged AS (
    SELECT * EXCLUDE (is_current) REPLACE (
        CASE WHEN is_current AND user_id NOT IN (SELECT user_id FROM unchanged) THEN TIMESTAMP '2026-05-08'
             ELSE expiration_date END AS expiration_date)
    FROM user_versions
    UNION ALL
    SELECT *, TIMESTAMP '2026-05-08', NULL,
           1 + (SELECT count(*) FROM user_versions WHERE user_versions.user_id = reload.user_id)
    FROM reload WHERE user_id NOT IN (SELECT user_id FROM unchanged))
SELECT * EXCLUDE (version_no), expiration_date IS NULL AS is_current, version_no FROM merged
