SELECT source_file, unit, max(cycle) AS max_cycle FROM {{cycle_files_load}} r WHERE unit IS NOT NULL GROUP BY source_file, unit
