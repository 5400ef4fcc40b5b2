SELECT source_file, unit, min_cycle FROM {{series_starts}} s ORDER BY min_cycle, source_file, unit LIMIT 20
