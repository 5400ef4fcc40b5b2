SELECT * FROM {{unit_lifetimes}} u ORDER BY max_cycle DESC NULLS LAST, source_file, unit LIMIT 10
