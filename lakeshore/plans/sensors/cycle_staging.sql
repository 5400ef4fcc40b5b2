SELECT unit, cycle, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21, source_file, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY unit, cycle, source_file
                                 ORDER BY loaded_at DESC NULLS LAST, op_setting_1 DESC NULLS LAST, op_setting_2 DESC NULLS LAST, op_setting_3 DESC NULLS LAST, sensor_1 DESC NULLS LAST, sensor_2 DESC NULLS LAST, sensor_3 DESC NULLS LAST, sensor_4 DESC NULLS LAST, sensor_5 DESC NULLS LAST, sensor_6 DESC NULLS LAST, sensor_7 DESC NULLS LAST, sensor_8 DESC NULLS LAST, sensor_9 DESC NULLS LAST, sensor_10 DESC NULLS LAST, sensor_11 DESC NULLS LAST, sensor_12 DESC NULLS LAST, sensor_13 DESC NULLS LAST, sensor_14 DESC NULLS LAST, sensor_15 DESC NULLS LAST, sensor_16 DESC NULLS LAST, sensor_17 DESC NULLS LAST, sensor_18 DESC NULLS LAST, sensor_19 DESC NULLS LAST, sensor_20 DESC NULLS LAST, sensor_21 DESC NULLS LAST) AS rn
    FROM {{cycle_files_load}} r
) x
WHERE rn = 1
