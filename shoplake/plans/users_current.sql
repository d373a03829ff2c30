SELECT user_id, name, email, address, status, created_at, changed_at FROM live_users
