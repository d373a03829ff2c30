SELECT order_id,
       CASE WHEN live.op IS NULL THEN 'not_live'
            WHEN (booked.user_id, booked.order_date, booked.total_amount, booked.order_status)
                 IS DISTINCT FROM (live.user_id, live.order_date, live.total_amount, live.order_status)
                THEN 'other_version'
            WHEN fact_rows > 1 THEN 'repeated' END AS finding,
       fact_rows,
       CAST(coalesce(CASE WHEN booked.order_status = 'completed' THEN fact_rows * booked.total_amount END, 0)
            - coalesce(CASE WHEN live.order_status = 'completed' THEN live.total_amount END, 0) AS DECIMAL(20,2))
           AS excess_revenue
FROM (SELECT order_id, user_id, order_date, total_amount, order_status, count(*) AS fact_rows FROM fact GROUP BY ALL)
    AS booked
LEFT JOIN live_orders AS live USING (order_id)
WHERE finding IS NOT NULL
