SELECT CAST(session_start AS DATE) AS date_utc,
       count(*)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS users,
       count_if(events_in_session = 1)::BIGINT AS single_event_sessions,
       avg(events_in_session) AS avg_events_per_session,
       avg(session_duration_seconds) AS avg_duration_seconds
FROM {{user_sessions}} s
GROUP BY 1
