SELECT source_file, unit, count(*)::BIGINT AS cycles,
       regr_slope(sensor_2, CAST(cycle AS DOUBLE)) AS sensor_2_slope,
       regr_slope(sensor_3, CAST(cycle AS DOUBLE)) AS sensor_3_slope,
       regr_slope(sensor_4, CAST(cycle AS DOUBLE)) AS sensor_4_slope,
       regr_slope(sensor_7, CAST(cycle AS DOUBLE)) AS sensor_7_slope,
       regr_slope(sensor_11, CAST(cycle AS DOUBLE)) AS sensor_11_slope,
       regr_slope(sensor_12, CAST(cycle AS DOUBLE)) AS sensor_12_slope,
       regr_slope(sensor_15, CAST(cycle AS DOUBLE)) AS sensor_15_slope,
       regr_slope(sensor_20, CAST(cycle AS DOUBLE)) AS sensor_20_slope,
       regr_slope(sensor_21, CAST(cycle AS DOUBLE)) AS sensor_21_slope
FROM {{cycle_staging}} s
WHERE unit IS NOT NULL AND cycle IS NOT NULL
GROUP BY source_file, unit
