SELECT as_of, user_id, name, email, address, status, created_at, effective_date, expiration_date
FROM unnest([TIMESTAMP '2026-02-15', TIMESTAMP '2026-03-15', TIMESTAMP '2026-04-15']) AS instants(as_of)
JOIN user_versions ON effective_date <= as_of AND (expiration_date IS NULL OR expiration_date > as_of)
