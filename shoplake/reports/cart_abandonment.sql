SELECT event_id, user_id, product_id, event_time AS cart_time, category, price
FROM timed_events AS cart LEFT JOIN products USING (product_id)
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM timed_events AS sale
      WHERE sale.event_type = 'purchase' AND sale.user_id = cart.user_id AND sale.product_id = cart.product_id
        AND sale.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOUR)
