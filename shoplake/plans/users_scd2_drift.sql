SELECT user_id,
       CASE WHEN copied.seq IS NULL THEN 'missing'
            WHEN live.seq IS NULL THEN 'not_live'
            WHEN (copied.name, copied.email, copied.address, copied.created_at, copied.status)
                 IS DISTINCT FROM (live.name, live.email, live.address, live.created_at, live.status)
            THEN 'other_version'
            WHEN versions > 1 THEN 'repeated' END AS finding,
       coalesce(versions, 0) AS current_versions, copied.status AS dimension_status, live.status AS live_status
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS versions
      FROM batch_versions
      WHERE is_current
      QUALIFY row_number() OVER (
          PARTITION BY user_id ORDER BY name DESC, email DESC, address DESC, created_at DESC, status DESC) = 1
     ) AS copied
FULL JOIN live_users AS live USING (user_id)
WHERE finding IS NOT NULL
