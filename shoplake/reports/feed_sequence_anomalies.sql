WITH changes AS (
    SELECT 'users' AS source_table, user_id AS record_key, op, file_time, row_no, seq,
           [name, email, address, created_text, status] AS data
    FROM user_changes
    UNION ALL
    SELECT 'orders', order_id, op, file_time, row_no, seq, [user_id, date_text, amount_text, order_status]
    FROM order_changes),
judged AS (
    SELECT *, coalesce(lag(op) OVER feed, 'D') <> 'D' AS live, data IS NOT DISTINCT FROM lag(data) OVER feed AS same
    FROM changes WINDOW feed AS (PARTITION BY source_table, record_key ORDER BY seq))
SELECT source_table, file_time, row_no, record_key,
       CASE WHEN op = 'I' AND live THEN 'insert_of_live_key'
            WHEN op = 'U' AND NOT live THEN 'update_of_absent_key'
            WHEN op = 'D' AND NOT live THEN 'delete_of_absent_key'
            WHEN op = 'U' AND same THEN 'update_without_change' END AS anomaly
FROM judged
WHERE anomaly IS NOT NULL
