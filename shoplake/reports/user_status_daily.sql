SELECT report_day, status, count(*) AS user_count, count(*) / sum(count(*)) OVER (PARTITION BY report_day) AS share
FROM (SELECT * FROM report_days JOIN user_changes ON changed_at < report_day + 1
      QUALIFY seq = max(seq) OVER (PARTITION BY report_day, user_id))
WHERE op <> 'D'
GROUP BY report_day, status
