SELECT count_if(event_id IS NULL OR user_id IS NULL OR event_time_utc IS NULL)::BIGINT AS missing_rows
FROM {{event_staging}} s
