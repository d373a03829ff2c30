SELECT CASE WHEN user_id IN (SELECT user_id FROM users_load) THEN 'U' ELSE 'I' END AS op, *
FROM (SELECT * FROM users_reload EXCEPT SELECT * FROM users_load)
UNION ALL
SELECT 'D', * FROM users_load WHERE user_id NOT IN (SELECT user_id FROM users_reload)
