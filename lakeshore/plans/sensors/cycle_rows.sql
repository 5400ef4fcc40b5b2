-- Delivered lines split on white space into 26 typed fields; blank lines skipped.
SELECT CAST(tok[1] AS INTEGER) AS unit,
       CAST(tok[2] AS INTEGER) AS cycle,
       CAST(tok[3] AS DOUBLE) AS op_setting_1,
       CAST(tok[4] AS DOUBLE) AS op_setting_2,
       CAST(tok[5] AS DOUBLE) AS op_setting_3,
       CAST(tok[6] AS DOUBLE) AS sensor_1,
       CAST(tok[7] AS DOUBLE) AS sensor_2,
       CAST(tok[8] AS DOUBLE) AS sensor_3,
       CAST(tok[9] AS DOUBLE) AS sensor_4,
       CAST(tok[10] AS DOUBLE) AS sensor_5,
       CAST(tok[11] AS DOUBLE) AS sensor_6,
       CAST(tok[12] AS DOUBLE) AS sensor_7,
       CAST(tok[13] AS DOUBLE) AS sensor_8,
       CAST(tok[14] AS DOUBLE) AS sensor_9,
       CAST(tok[15] AS DOUBLE) AS sensor_10,
       CAST(tok[16] AS DOUBLE) AS sensor_11,
       CAST(tok[17] AS DOUBLE) AS sensor_12,
       CAST(tok[18] AS DOUBLE) AS sensor_13,
       CAST(tok[19] AS DOUBLE) AS sensor_14,
       CAST(tok[20] AS DOUBLE) AS sensor_15,
       CAST(tok[21] AS DOUBLE) AS sensor_16,
       CAST(tok[22] AS DOUBLE) AS sensor_17,
       CAST(tok[23] AS DOUBLE) AS sensor_18,
       CAST(tok[24] AS DOUBLE) AS sensor_19,
       CAST(tok[25] AS DOUBLE) AS sensor_20,
       CAST(tok[26] AS DOUBLE) AS sensor_21,
       source_file, landed_at AS loaded_at
FROM (
    SELECT source_file, landed_at, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
    FROM cycle_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
) t
