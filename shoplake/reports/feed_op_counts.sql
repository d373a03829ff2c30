SELECT source_table, CAST(file_time AS DATE) AS feed_day, op, count(*) AS row_count,
       count(DISTINCT record_key) AS key_count, count(DISTINCT changed_at) AS file_count
FROM (SELECT 'users' AS source_table, user_id AS record_key, op, file_time, changed_at FROM user_feed
      UNION ALL
      SELECT 'orders', order_id, op, file_time, changed_at FROM order_feed)
GROUP BY ALL
