SELECT event_id, event_time_utc, ingested_at_utc, user_id, lower(event_type) AS event_type, page, referrer,
       device, country, error_code, source_file, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, ingested_at_utc DESC NULLS LAST,
                 event_time_utc DESC NULLS LAST, user_id DESC NULLS LAST, event_type DESC NULLS LAST,
                 page DESC NULLS LAST, referrer DESC NULLS LAST, device DESC NULLS LAST,
                 country DESC NULLS LAST, error_code DESC NULLS LAST) AS rn
    FROM {{event_files_load}} r
) s
WHERE rn = 1
