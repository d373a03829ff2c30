SELECT op, order_id, user_id, date_text AS order_date, amount_text AS total_amount, order_status, file_time, row_no,
       reasons
FROM (SELECT *, concat_ws(',',
                 CASE WHEN coalesce(op, '') NOT IN ('I', 'U') THEN 'bad_op' END,
                 CASE WHEN user_id IS NULL THEN 'missing_user' END,
                 CASE WHEN order_date IS NULL THEN 'bad_date' END,
                 CASE WHEN total_amount IS NULL THEN 'bad_amount' END,
                 CASE WHEN total_amount < 0 THEN 'negative_amount' END,
                 CASE WHEN coalesce(order_status, '') NOT IN ('pending', 'completed', 'cancelled') THEN 'bad_status' END
             ) AS reasons
      FROM order_feed WHERE op IS DISTINCT FROM 'D')
WHERE reasons <> ''
