SELECT 'duplicate_events' AS "check", 'fatal' AS severity, count(*)::BIGINT AS violations, count(*) = 0 AS passed
FROM (SELECT event_id FROM {{event_staging}} s GROUP BY event_id HAVING count(*) > 1) d
UNION ALL
SELECT 'missing_event_fields', 'advisory', missing_rows, missing_rows = 0 FROM {{dq_missing_event_fields}} m
UNION ALL
SELECT 'negative_sessions', 'fatal', count(*)::BIGINT, count(*) = 0 FROM {{dq_negative_sessions}} n
