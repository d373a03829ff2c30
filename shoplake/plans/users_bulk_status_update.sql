SELECT user_id, name, email, address, CASE WHEN was_updated THEN 'inactive' ELSE status END AS status, created_at,
       was_updated
FROM (SELECT *, status IS NOT DISTINCT FROM 'active' AND NOT EXISTS (
                    SELECT 1 FROM live_orders
                    WHERE live_orders.user_id = live_users.user_id AND order_date >= '2026-03-01') AS was_updated
      FROM live_users)
