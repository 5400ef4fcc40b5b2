WITH active AS (
    SELECT DISTINCT CAST(event_time_utc AS DATE) AS d, user_id FROM {{event_staging}} s WHERE event_time_utc IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date_utc FROM active
)
SELECT date_utc,
       count(DISTINCT CASE WHEN d = date_utc THEN user_id END)::BIGINT AS active_1d,
       count(DISTINCT CASE WHEN d > date_utc - 7 THEN user_id END)::BIGINT AS active_7d,
       count(DISTINCT user_id)::BIGINT AS active_28d
FROM days LEFT JOIN active ON d <= date_utc AND d > date_utc - 28
GROUP BY date_utc
