-- Eligible events with their user's session number.
SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time_utc, event_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
FROM (
    SELECT *, CASE WHEN prev_us IS NOT NULL AND epoch_us(event_time_utc) - prev_us <= 1800000000
                   THEN 0 ELSE 1 END AS is_new
    FROM (
        SELECT *, lag(epoch_us(event_time_utc)) OVER (PARTITION BY user_id ORDER BY event_time_utc, event_id) AS prev_us
        FROM {{event_staging}} s
        WHERE user_id IS NOT NULL AND event_time_utc IS NOT NULL
    ) a
) b
