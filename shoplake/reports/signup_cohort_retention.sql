WITH members AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM live_users WHERE created_at IS NOT NULL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS month_offset, cohort_size,
       count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
FROM members JOIN completed_orders USING (user_id)
WHERE order_date >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
