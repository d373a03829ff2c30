SELECT * EXCLUDE (event_time, copy_no), CAST(landed_at AS DATE) AS landing_day FROM raw_events
