SELECT source_file, unit, cycle,
       CAST(max(cycle) OVER (PARTITION BY source_file, unit) - cycle AS INTEGER) AS rul,
       sensor_2, sensor_3, sensor_4, sensor_7, sensor_11, sensor_12, sensor_15, sensor_20, sensor_21,
       sensor_2 - lag(sensor_2) OVER w AS sensor_2_delta,
       sensor_3 - lag(sensor_3) OVER w AS sensor_3_delta,
       sensor_4 - lag(sensor_4) OVER w AS sensor_4_delta,
       sensor_7 - lag(sensor_7) OVER w AS sensor_7_delta,
       sensor_11 - lag(sensor_11) OVER w AS sensor_11_delta,
       sensor_12 - lag(sensor_12) OVER w AS sensor_12_delta,
       sensor_15 - lag(sensor_15) OVER w AS sensor_15_delta,
       sensor_20 - lag(sensor_20) OVER w AS sensor_20_delta,
       sensor_21 - lag(sensor_21) OVER w AS sensor_21_delta,
       avg(sensor_2) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_2_rollmean_5,
       avg(sensor_3) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_3_rollmean_5,
       avg(sensor_4) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_4_rollmean_5,
       avg(sensor_7) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_7_rollmean_5,
       avg(sensor_11) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_11_rollmean_5,
       avg(sensor_12) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_12_rollmean_5,
       avg(sensor_15) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_15_rollmean_5,
       avg(sensor_20) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_20_rollmean_5,
       avg(sensor_21) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_21_rollmean_5
FROM {{cycle_staging}} s
WINDOW w AS (PARTITION BY source_file, unit ORDER BY cycle)
