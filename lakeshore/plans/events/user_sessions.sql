SELECT user_id, session_number::BIGINT AS session_number,
       min(event_time_utc) AS session_start, max(event_time_utc) AS session_end,
       count(*)::BIGINT AS events_in_session,
       (epoch_us(max(event_time_utc)) - epoch_us(min(event_time_utc))) / 1000000.0 AS session_duration_seconds
FROM {{numbered_events}} n
GROUP BY user_id, session_number
