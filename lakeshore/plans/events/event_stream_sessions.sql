SELECT user_id, session_start, session_end, events_in_session, session_duration_seconds FROM {{user_sessions}} s
