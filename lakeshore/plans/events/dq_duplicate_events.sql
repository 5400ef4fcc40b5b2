SELECT event_id, count(*)::BIGINT AS cnt
FROM {{event_files_load}} r
GROUP BY event_id
HAVING count(*) > 1
