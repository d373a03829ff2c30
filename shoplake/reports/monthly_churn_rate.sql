WITH instants AS (SELECT make_date(2026, month, 1) AS instant FROM range(2, 6) AS months(month)),
states AS (
    SELECT instant, user_id, op <> 'D' AND status IN ('active', 'premium') AS engaged,
           op <> 'D' AND status IN ('inactive', 'suspended') AS churned, op = 'D' AS absent
    FROM instants JOIN user_changes ON changed_at <= instant
    QUALIFY seq = max(seq) OVER (PARTITION BY instant, user_id))
SELECT instants.instant AS month_start,
       count(*) FILTER (was.engaged) AS engaged_users,
       count(*) FILTER (was.engaged AND later.churned) AS churned_users,
       count(*) FILTER (was.engaged AND later.absent) AS deleted_users,
       count(*) FILTER (was.churned AND later.engaged) AS returned_users,
       churned_users / nullif(engaged_users, 0) AS churn_rate
FROM instants
LEFT JOIN states AS was ON was.instant = instants.instant
LEFT JOIN states AS later ON later.user_id = was.user_id AND later.instant = was.instant + INTERVAL 1 MONTH
WHERE instants.instant < '2026-05-01'
GROUP BY instants.instant
