SELECT 'duplicate_cycles' AS "check", 'fatal' AS severity, count(*)::BIGINT AS violations, count(*) = 0 AS passed
FROM (SELECT 1 FROM {{cycle_staging}} s GROUP BY unit, cycle, source_file HAVING count(*) > 1) d
UNION ALL
SELECT 'missing_cycle_keys', 'advisory', missing_rows, missing_rows = 0 FROM {{dq_missing_cycle_keys}} m
UNION ALL
SELECT 'series_start', 'advisory', count(*)::BIGINT, count(*) = 0 FROM {{series_starts}} s
