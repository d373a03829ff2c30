WITH links AS (
    SELECT 'order_user' AS relation, user_id AS id, user_id NOT IN (SELECT user_id FROM live_users) AS orphan
    FROM live_orders
    UNION ALL SELECT 'line_order', order_id, order_id NOT IN (SELECT order_id FROM live_orders) FROM order_items
    UNION ALL SELECT 'line_product', product_id, product_id NOT IN (SELECT product_id FROM products) FROM order_items
    UNION ALL SELECT 'event_user', user_id, user_id NOT IN (SELECT user_id FROM live_users) FROM click_events
    UNION ALL SELECT 'event_product', product_id, product_id NOT IN (SELECT product_id FROM products) FROM click_events)
SELECT names.relation, count(links.relation) AS child_rows, count(links.relation) - count(id) AS null_rows,
       count(id) FILTER (orphan) AS orphan_rows, count(DISTINCT id) FILTER (orphan) AS orphan_keys,
       count(id) FILTER (orphan) = 0 AS passed
FROM unnest(['order_user', 'line_order', 'line_product', 'event_user', 'event_product']) AS names(relation)
LEFT JOIN links ON links.relation = names.relation
GROUP BY names.relation
