WITH weighted AS (
    SELECT *, CAST(abs(total_amount) * 100 AS HUGEINT) AS cents,
           CASE WHEN quantity > 0 AND price_at_time > 0 THEN CAST(price_at_time * 100 AS HUGEINT) * quantity ELSE 0 END AS value
    FROM order_items JOIN live_orders USING (order_id)),
claims AS (
    SELECT *, CASE WHEN max(value) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE value END AS weight FROM weighted),
cut AS (
    SELECT *, cents * weight // sum(weight) OVER same_order AS share, cents * weight % sum(weight) OVER same_order AS lost
    FROM claims
    WINDOW same_order AS (PARTITION BY order_id))
SELECT item_id, order_id, user_id, order_date, order_status, product_id, name AS product_name, category, quantity,
       price_at_time,
       CAST(sign(total_amount) * 0.01 * CAST(share + CAST(
           row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, item_id)
               <= cents - sum(share) OVER (PARTITION BY order_id) AS INT) AS BIGINT) AS DECIMAL(10,2)) AS allocated_amount
FROM cut LEFT JOIN products USING (product_id)
