SELECT event_id, event_time_utc, ingested_at_utc, user_id, event_type, page, referrer, device, country,
       error_code, source_file, loaded_at
FROM (
    SELECT *, max(source_file) OVER (PARTITION BY event_id) AS last_file
    FROM {{delivered_rows}} d
) r
WHERE source_file = last_file
