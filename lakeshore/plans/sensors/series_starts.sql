SELECT source_file, unit, min(cycle) AS min_cycle
FROM {{cycle_staging}} s
WHERE unit IS NOT NULL AND cycle IS NOT NULL
GROUP BY source_file, unit
HAVING min(cycle) <> 1
