SELECT event_id, event_time_utc, ingested_at_utc, user_id, event_type, page, referrer, device, country,
       error_code, source_file
FROM {{event_staging}} s
