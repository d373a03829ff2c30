WITH sales AS (SELECT product_id, user_id, order_date, quantity FROM completed_orders JOIN order_items USING (order_id)),
first_views AS (
    SELECT product_id, user_id, min(event_time) AS first_view
    FROM timed_events WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY ALL)
SELECT *, converted_viewers / nullif(viewers, 0) AS conversion
FROM (SELECT product_id, category,
             (SELECT count(*) FROM timed_events WHERE product_id = p.product_id AND event_type = 'view') AS views,
             (SELECT count(*) FROM timed_events WHERE product_id = p.product_id AND event_type = 'add_to_cart')
                 AS add_to_carts,
             (SELECT count(*) FROM first_views WHERE product_id = p.product_id) AS viewers,
             (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM sales WHERE product_id = p.product_id) AS units_sold,
             (SELECT count(DISTINCT user_id) FROM first_views JOIN sales USING (product_id, user_id)
              WHERE product_id = p.product_id AND order_date >= first_view) AS converted_viewers
      FROM products AS p)
