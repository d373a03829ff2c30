SELECT *, (update_rows > 1 AND insert_rows > 0) OR (delete_rows > 1 AND insert_rows + update_rows > 0) AS ambiguous
FROM (SELECT user_id, count(*) FILTER (op = 'I') AS insert_rows, count(*) FILTER (op = 'U') AS update_rows,
             count(*) FILTER (op = 'D') AS delete_rows
      FROM user_changes GROUP BY user_id)
WHERE insert_rows > 1 OR update_rows > 1 OR delete_rows > 1
