SELECT source_file, unit, cycle, sensor_2, sensor_3, sensor_4, sensor_7, sensor_11, sensor_12, sensor_15, sensor_20, sensor_21, sensor_2_delta, sensor_3_delta, sensor_4_delta, sensor_7_delta, sensor_11_delta, sensor_12_delta, sensor_15_delta, sensor_20_delta, sensor_21_delta, sensor_2_rollmean_5, sensor_3_rollmean_5, sensor_4_rollmean_5, sensor_7_rollmean_5, sensor_11_rollmean_5, sensor_12_rollmean_5, sensor_15_rollmean_5, sensor_20_rollmean_5, sensor_21_rollmean_5 FROM {{engine_features}} f
