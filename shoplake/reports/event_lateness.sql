SELECT CAST(landed_at AS DATE) AS landing_day,
       CASE WHEN delay IS NULL THEN 'unknown' WHEN delay < 0 THEN 'early' WHEN delay < 120 THEN 'under_2m'
            WHEN delay < 3600 THEN 'under_1h' WHEN delay < 86400 THEN 'under_1d' ELSE 'longer' END AS delay_band,
       count(*) FILTER (copy_no = 1) AS first_arrivals, count(*) FILTER (copy_no > 1) AS copies,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(event_time)) / 1e6 AS delay FROM raw_events WHERE event_id IS NOT NULL)
GROUP BY ALL
