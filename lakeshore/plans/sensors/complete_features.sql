SELECT * FROM {{engine_features}} f WHERE source_file IS NOT NULL AND unit IS NOT NULL AND cycle IS NOT NULL AND rul IS NOT NULL AND sensor_2 IS NOT NULL AND sensor_3 IS NOT NULL AND sensor_4 IS NOT NULL AND sensor_7 IS NOT NULL AND sensor_11 IS NOT NULL AND sensor_12 IS NOT NULL AND sensor_15 IS NOT NULL AND sensor_20 IS NOT NULL AND sensor_21 IS NOT NULL AND sensor_2_delta IS NOT NULL AND sensor_3_delta IS NOT NULL AND sensor_4_delta IS NOT NULL AND sensor_7_delta IS NOT NULL AND sensor_11_delta IS NOT NULL AND sensor_12_delta IS NOT NULL AND sensor_15_delta IS NOT NULL AND sensor_20_delta IS NOT NULL AND sensor_21_delta IS NOT NULL AND sensor_2_rollmean_5 IS NOT NULL AND sensor_3_rollmean_5 IS NOT NULL AND sensor_4_rollmean_5 IS NOT NULL AND sensor_7_rollmean_5 IS NOT NULL AND sensor_11_rollmean_5 IS NOT NULL AND sensor_12_rollmean_5 IS NOT NULL AND sensor_15_rollmean_5 IS NOT NULL AND sensor_20_rollmean_5 IS NOT NULL AND sensor_21_rollmean_5 IS NOT NULL
