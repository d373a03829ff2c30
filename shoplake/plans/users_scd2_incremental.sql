WITH runs AS (
    SELECT *, CASE WHEN file_time IS NULL THEN TIMESTAMP '2026-02-01'
                   WHEN file_time < '2026-03-01' THEN TIMESTAMP '2026-03-01'
                   WHEN file_time < '2026-04-01' THEN TIMESTAMP '2026-04-01'
                   ELSE TIMESTAMP '2026-05-01' END AS run_time,
           strpos('IUD', op) AS phase
    FROM user_changes),
added AS (
    SELECT * FROM runs QUALIFY op = 'I' OR (op = 'U' AND seq = max(seq) OVER (PARTITION BY user_id, run_time, op))),
dated AS (
    SELECT user_id, name, email, address, status, created_at, run_time AS effective_date,
           (SELECT min(later.run_time) FROM runs AS later
            WHERE later.user_id = added.user_id AND later.op <> 'I'
              AND (later.run_time, later.phase) > (added.run_time, added.phase)) AS expiration_date
    FROM added)
SELECT *, expiration_date IS NULL AS is_current FROM dated
