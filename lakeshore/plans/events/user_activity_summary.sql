SELECT user_id, count(*)::BIGINT AS events, max(session_number)::BIGINT AS sessions,
       min(event_time_utc) AS first_seen, max(event_time_utc) AS last_seen,
       count(DISTINCT CAST(event_time_utc AS DATE))::BIGINT AS active_days
FROM {{numbered_events}} n
GROUP BY user_id
