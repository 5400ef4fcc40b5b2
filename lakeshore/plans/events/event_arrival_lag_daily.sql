SELECT CAST(event_time_utc AS DATE) AS date_utc,
       count(*)::BIGINT AS events,
       count_if(epoch_us(ingested_at_utc) - epoch_us(event_time_utc) > 3600000000)::BIGINT AS late_events,
       max((epoch_us(ingested_at_utc) - epoch_us(event_time_utc)) / 1000000.0) AS max_lag_seconds
FROM {{event_staging}} s
WHERE event_time_utc IS NOT NULL AND ingested_at_utc IS NOT NULL
GROUP BY 1
