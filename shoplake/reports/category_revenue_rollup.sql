SELECT ['category_month', 'category', 'month', 'total'][1 + grouping(category, order_month)] AS grain,
       category, order_month,
       CAST(coalesce(sum(quantity * CAST(price_at_time AS DECIMAL(20,2))), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM completed_orders)
JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (category, order_month)
HAVING count(*) > 0
