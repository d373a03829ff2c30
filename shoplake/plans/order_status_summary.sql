WITH totals AS (
    SELECT order_status, count(*) AS count, count(total_amount) AS priced,
           CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
    FROM fact GROUP BY order_status)
SELECT order_status, count,
       CAST(CAST(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) AS BIGINT) * 0.01 AS DECIMAL(11,2))
           AS avg_value,
       CAST(row_number() OVER (ORDER BY count DESC, order_status NULLS LAST) AS INT) AS sort_position
FROM totals
