WITH active AS (
    SELECT DISTINCT user_id, CAST(event_time_utc AS DATE) AS d
    FROM {{event_staging}} s
    WHERE user_id IS NOT NULL AND event_time_utc IS NOT NULL
), firsts AS (
    SELECT user_id, min(d) AS cohort_date FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_date, count(*)::BIGINT AS cohort_users FROM firsts GROUP BY cohort_date
)
SELECT cohort_date, CAST(d - cohort_date AS INTEGER) AS days_since, cohort_users, count(*)::BIGINT AS active_users,
       count(*) / cohort_users AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, d, cohort_users
