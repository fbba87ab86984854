WITH events AS (
    SELECT user_id, spoiler_flag, record_create_timestamp AS time,
        time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTES AS is_new
    FROM on_time_reviews WHERE user_id IS NOT NULL
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS event_count,
    count(*) FILTER (spoiler_flag) AS spoiler_count
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY time) AS session_no FROM events)
GROUP BY user_id, session_no
