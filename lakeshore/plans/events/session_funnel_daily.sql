WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_number ORDER BY event_time_utc, event_id) AS place
    FROM {{numbered_events}} n
), typed AS (
    SELECT user_id, session_number, min(event_time_utc) AS session_start,
           string_agg(CASE event_type WHEN 'page_view' THEN 'v' WHEN 'click' THEN 'c' WHEN 'signup' THEN 's' ELSE '-' END,
                      '' ORDER BY place) AS steps
    FROM placed
    GROUP BY user_id, session_number
)
SELECT CAST(session_start AS DATE) AS date_utc, count(*)::BIGINT AS sessions,
       count_if(steps LIKE '%v%')::BIGINT AS viewed,
       count_if(steps LIKE '%v%c%')::BIGINT AS clicked,
       count_if(steps LIKE '%v%c%s%')::BIGINT AS signed_up
FROM typed
GROUP BY 1
