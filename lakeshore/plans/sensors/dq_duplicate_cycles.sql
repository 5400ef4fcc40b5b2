SELECT source_file, unit, cycle, count(*)::BIGINT AS cnt
FROM {{cycle_files_load}} r
GROUP BY source_file, unit, cycle
HAVING count(*) > 1
ORDER BY source_file, unit, cycle
LIMIT 10
