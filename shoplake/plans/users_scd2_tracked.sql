WITH kept AS (
    SELECT * FROM user_changes
    WINDOW feed AS (PARTITION BY user_id ORDER BY seq)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER feed, 'D') = 'D'
         OR address IS DISTINCT FROM lag(address) OVER feed OR status IS DISTINCT FROM lag(status) OVER feed)
SELECT user_id, name, email, address, status, created_at, changed_at AS effective_date, expiration_date,
       expiration_date IS NULL AS is_current, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS version_no
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY seq) AS expiration_date FROM kept)
WHERE op <> 'D'
