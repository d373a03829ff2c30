WITH lines AS (
    SELECT order_id, count(*) AS n,
           CASE WHEN bool_and(quantity IS NOT NULL AND price_at_time IS NOT NULL)
                THEN CAST(sum(quantity * CAST(price_at_time AS DECIMAL(20,2))) AS DECIMAL(28,2)) END AS lines_amount
    FROM order_items GROUP BY order_id)
SELECT order_id,
       CASE WHEN op IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL OR lines_amount IS NULL THEN 'unknown_amount'
            WHEN total_amount <> lines_amount THEN 'mismatch' END AS finding,
       coalesce(n, 0) AS line_count, total_amount, lines_amount,
       CAST(total_amount - lines_amount AS DECIMAL(28,2)) AS difference
FROM live_orders FULL JOIN lines USING (order_id)
WHERE finding IS NOT NULL
