WITH fitting AS (
    SELECT order_id, name, email, status, effective_date AS version_start
    FROM live_orders JOIN user_versions USING (user_id)
    WHERE order_date >= '2026-02-01' AND effective_date <= order_date
      AND (expiration_date IS NULL OR expiration_date > order_date)
    UNION ALL
    SELECT order_id, name, email, status, TIMESTAMP '2026-02-01'
    FROM live_orders JOIN users_load USING (user_id)
    WHERE order_date < '2026-02-01')
SELECT order_id, user_id, order_date, total_amount, order_status,
       name AS user_name, email AS user_email, status AS user_status, version_start
FROM live_orders LEFT JOIN fitting USING (order_id)
