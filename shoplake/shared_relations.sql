WITH
-- Every time text in the raw tables, with the UTC time it stands for. Unreadable texts have no row.
times AS (
    SELECT text,
           try_cast(part.day AS DATE)
               + to_hours(coalesce(try_cast(part.hour AS INT), 0))
               + to_minutes(coalesce(try_cast(part.minute AS INT), 0))
               + to_seconds(coalesce(try_cast(part.second AS INT), 0))
               + to_microseconds(CAST(rpad(part.fraction, 6, '0') AS INT))
               - to_hours(coalesce(try_cast(part.sign || part.zone_hours AS INT), 0))
               - to_minutes(coalesce(try_cast(part.sign || part.zone_minutes AS INT), 0)) AS time
    FROM (
        SELECT text,
               regexp_extract(
                   text,
                   '^ *(\d{4}-\d\d-\d\d)(?:[T ]([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?)? *$',
                   ['day', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hours', 'zone_minutes']) AS part
        FROM (SELECT created_at AS text FROM users_load UNION SELECT created_at FROM users_cdc
              UNION SELECT created_at FROM users_reload UNION SELECT order_date FROM orders_load
              UNION SELECT order_date FROM orders_cdc UNION SELECT event_timestamp FROM click_events))
    WHERE try_cast(part.day AS DATE) IS NOT NULL),

-- The feeds, with `seq` in feed order and the parsed values beside the raw text.
user_feed AS (
    SELECT feed.*, times.time AS created_at,
           coalesce(file_time, TIMESTAMP '2026-02-01') AS changed_at,
           row_number() OVER (ORDER BY file_time NULLS FIRST, row_no, user_id) AS seq
    FROM (SELECT 'I' AS op, user_id, name, email, address, status, created_at AS created_text,
                 CAST(NULL AS TIMESTAMP) AS file_time, CAST(NULL AS BIGINT) AS row_no
          FROM users_load
          UNION ALL
          SELECT op, user_id, name, email, address, status, created_at, make_timestamp(epoch_us(file_time)), row_no
          FROM users_cdc) AS feed
    LEFT JOIN times ON times.text = created_text),
order_feed AS (
    SELECT feed.*, times.time AS order_date,
           CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+(\.\d*)?|\.\d+) *')
                THEN try_cast(try_cast(amount_text AS DECIMAL(38,20)) AS DECIMAL(10,2)) END AS total_amount,
           coalesce(file_time, TIMESTAMP '2026-02-01') AS changed_at,
           row_number() OVER (ORDER BY file_time NULLS FIRST, row_no, order_id) AS seq
    FROM (SELECT 'I' AS op, order_id, user_id, order_date AS date_text, total_amount AS amount_text, order_status,
                 CAST(NULL AS TIMESTAMP) AS file_time, CAST(NULL AS BIGINT) AS row_no
          FROM orders_load
          UNION ALL
          SELECT op, order_id, user_id, order_date, total_amount, order_status,
                 make_timestamp(epoch_us(file_time)), row_no
          FROM orders_cdc) AS feed
    LEFT JOIN times ON times.text = date_text),
user_changes AS (SELECT * FROM user_feed WHERE op IN ('I', 'U', 'D')),
order_changes AS (SELECT * FROM order_feed WHERE op IN ('I', 'U', 'D')),

live_users AS (SELECT * FROM user_changes QUALIFY seq = max(seq) OVER (PARTITION BY user_id) AND op <> 'D'),
live_orders AS (SELECT * FROM order_changes QUALIFY seq = max(seq) OVER (PARTITION BY order_id) AND op <> 'D'),
completed_orders AS (SELECT * FROM live_orders WHERE order_status = 'completed'),

user_versions AS (
    SELECT user_id, name, email, address, status, created_at, changed_at AS effective_date, expiration_date,
           expiration_date IS NULL AS is_current, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS version_no
    FROM (SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY seq) AS expiration_date FROM user_changes)
    WHERE op <> 'D'),

-- The versions that one batch of the whole feed makes: every insert, and each user's last update.
batch_versions AS (
    SELECT *, NOT bool_or(op = 'D') OVER same_user AND (op = 'U' OR NOT bool_or(op = 'U') OVER same_user) AS is_current
    FROM user_changes
    WINDOW same_user AS (PARTITION BY user_id)
    QUALIFY op = 'I' OR seq = max(CASE WHEN op = 'U' THEN seq END) OVER same_user),
fact AS (
    SELECT order_id, latest.user_id, order_date, total_amount, order_status,
           name AS user_name, email AS user_email, status AS user_status
    FROM (SELECT * FROM order_feed WHERE op <> 'D'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS LAST, seq DESC) = 1) AS latest
    LEFT JOIN (SELECT * FROM batch_versions WHERE is_current) AS buyer ON buyer.user_id = latest.user_id),

raw_events AS (
    SELECT click_events.* REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at), times.time AS event_time,
           row_number() OVER (PARTITION BY event_id ORDER BY click_events.landed_at) AS copy_no
    FROM click_events LEFT JOIN times ON times.text = event_timestamp),
first_events AS (SELECT * FROM raw_events WHERE copy_no = 1),
timed_events AS (SELECT * FROM first_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL),
on_time_events AS (
    SELECT DISTINCT * EXCLUDE (landed_at, copy_no)
    FROM raw_events
    WHERE event_id IS NOT NULL AND event_time BETWEEN landed_at - INTERVAL 2 HOUR AND landed_at + INTERVAL 5 MINUTE),

report_days AS (SELECT DATE '2026-02-01' + CAST(n AS INT) AS report_day FROM range(89) AS numbers(n))
