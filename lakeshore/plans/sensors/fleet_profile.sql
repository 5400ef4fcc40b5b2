SELECT count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN unit IS NOT NULL AND source_file IS NOT NULL THEN source_file || '|' || unit END)::BIGINT AS units,
       count(DISTINCT source_file)::BIGINT AS files
FROM {{cycle_files_load}} r
