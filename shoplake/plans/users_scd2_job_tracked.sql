WITH kept AS (
    SELECT * FROM batch_versions AS version
    WHERE op = 'I' OR NOT EXISTS (
        SELECT 1 FROM batch_versions AS inserted
        WHERE inserted.op = 'I' AND inserted.user_id = version.user_id
          AND inserted.address IS NOT DISTINCT FROM version.address
          AND inserted.status IS NOT DISTINCT FROM version.status)),
judged AS (
    SELECT *, user_id IN (SELECT user_id FROM user_changes WHERE op = 'D')
              OR (op = 'I' AND user_id IN (SELECT user_id FROM kept WHERE op = 'U')) AS closed
    FROM kept)
SELECT user_id, name, email, address, status, created_at, TIMESTAMP '2026-05-01' AS effective_date,
       CASE WHEN closed THEN TIMESTAMP '2026-05-01' END AS expiration_date, NOT closed AS is_current
FROM judged
