SELECT * FROM (
    SELECT 'orders' AS table_name, order_id AS record_id, order_id, total_amount AS amount FROM live_orders
    UNION ALL
    SELECT 'order_items', item_id, order_id, price_at_time FROM order_items)
WHERE order_id NOT IN (SELECT order_id FROM live_orders WHERE order_status = 'cancelled' AND order_date < '2026-04-01')
