WITH steps AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type) OVER (PARTITION BY session_id ORDER BY event_time, event_id)
                  AS starts_run
    FROM timed_events WHERE session_id IS NOT NULL AND event_type IN ('view', 'click', 'add_to_cart', 'purchase')),
routes AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, event_id) FILTER (starts_run) AS path, count(*) AS n
    FROM steps GROUP BY session_id)
SELECT path, CAST(row_number() OVER (ORDER BY count(*) DESC, path) AS INT) AS path_rank, count(*) AS session_count,
       CAST(sum(n) AS BIGINT) AS event_count, count(*) / sum(count(*)) OVER () AS share
FROM routes
GROUP BY path
QUALIFY path_rank <= 100
