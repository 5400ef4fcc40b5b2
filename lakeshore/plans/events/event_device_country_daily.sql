SELECT CAST(event_time_utc AS DATE) AS date_utc, device, country,
       count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM {{event_staging}} s
WHERE event_time_utc IS NOT NULL
GROUP BY 1, 2, 3
