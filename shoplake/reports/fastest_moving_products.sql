WITH weekly AS (
    SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, product_id, CAST(sum(quantity) AS BIGINT) AS units
    FROM completed_orders JOIN order_items USING (order_id)
    WHERE quantity > 0 AND order_date IS NOT NULL
    GROUP BY ALL)
SELECT week_start, product_id, category, name,
       CAST(row_number() OVER (PARTITION BY week_start, category ORDER BY units DESC, product_id) AS INT) AS sales_rank,
       units, stock, 7 * CAST(stock AS DOUBLE) / units AS days_of_stock
FROM weekly JOIN products USING (product_id)
QUALIFY sales_rank <= 10
