WITH cells AS (
    SELECT unnest(['order_id', 'user_id', 'order_date', 'total_amount', 'order_status',
                   'user_name', 'user_email', 'user_status']) AS column_name,
           unnest([order_id, user_id, strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'), CAST(total_amount AS VARCHAR),
                   order_status, user_name, user_email, user_status]) AS value
    FROM fact),
counts AS (
    SELECT column_name, value, count(*) AS n,
           CASE WHEN column_name = 'total_amount' THEN try_cast(value AS DECIMAL(10,2)) END AS amount
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, (SELECT count(*) FROM fact) AS row_count,
       CAST((SELECT count(*) FROM fact) - coalesce(sum(n), 0) AS BIGINT) AS null_count,
       count(value) AS distinct_count,
       first(value ORDER BY amount, value) AS min_value,
       last(value ORDER BY amount, value) AS max_value,
       first(value ORDER BY n DESC, amount, value) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fact) ON COLUMNS(*) INTO NAME column_name VALUE filled)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
