SELECT CAST(event_time_utc AS DATE) AS date_utc, error_code, count(*)::BIGINT AS errors
FROM {{event_staging}} s
WHERE event_time_utc IS NOT NULL AND event_type = 'error'
GROUP BY 1, 2
