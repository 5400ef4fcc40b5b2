-- Delivered rows with a non-null event_id, times parsed, each delivery stamped
-- one second apart in file-name order after the replay clock.
WITH files AS (
    SELECT source_file,
           TIMESTAMP '2024-06-01 00:00:00' + to_seconds(row_number() OVER (ORDER BY source_file)) AS loaded_at
    FROM (SELECT DISTINCT source_file FROM event_log) f
)
SELECT e.event_id,
       CAST(rtrim(e.event_time_utc, 'Z') AS TIMESTAMP) AS event_time_utc,
       CAST(rtrim(e.ingested_at_utc, 'Z') AS TIMESTAMP) AS ingested_at_utc,
       e.user_id, e.event_type, e.page, e.referrer, e.device, e.country, e.error_code,
       e.source_file, f.loaded_at
FROM event_log e JOIN files f USING (source_file)
WHERE e.event_id IS NOT NULL
