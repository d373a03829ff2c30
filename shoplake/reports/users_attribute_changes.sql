WITH compared AS (
    SELECT *, [name, email, address, created_text, status] AS new_values, lag(op) OVER feed AS old_op,
           lag([name, email, address, created_text, status]) OVER feed AS old_values
    FROM user_changes WINDOW feed AS (PARTITION BY user_id ORDER BY seq))
SELECT * FROM (
    SELECT user_id, file_time, row_no, unnest(['name', 'email', 'address', 'created_at', 'status']) AS attribute,
           unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM compared WHERE op <> 'D' AND old_op <> 'D')
WHERE old_value IS DISTINCT FROM new_value
