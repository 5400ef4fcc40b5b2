SELECT * FROM {{user_sessions}} s WHERE session_duration_seconds < 0
