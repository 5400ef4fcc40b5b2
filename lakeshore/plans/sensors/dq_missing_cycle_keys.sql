SELECT count_if(unit IS NULL OR cycle IS NULL)::BIGINT AS missing_rows FROM {{cycle_staging}} s
