SELECT order_id, CAST(row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS INT) AS sort_position,
       order_date, total_amount,
       (SELECT count(*) FROM order_items WHERE order_items.order_id = live_orders.order_id) AS line_count
FROM live_orders
WHERE order_status = 'cancelled'
QUALIFY sort_position <= 50
