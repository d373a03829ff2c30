WITH pending AS (
    SELECT report_day, order_id, total_amount, order_date
    FROM report_days JOIN order_changes ON changed_at < report_day + 1
    QUALIFY seq = max(seq) OVER (PARTITION BY report_day, order_id) AND op <> 'D' AND order_status = 'pending')
SELECT report_day, count(order_id) AS pending_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS pending_amount, min(order_date) AS oldest_order_date
FROM report_days LEFT JOIN pending USING (report_day)
GROUP BY report_day
