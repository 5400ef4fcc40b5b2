WITH parsed AS (
    SELECT request_id, received_at,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
    FROM scoring_requests
), checked AS (
    SELECT request_id, received_at,
           p IS NOT NULL AND
           coalesce(json_type(json_extract(p, '$."sensor_2"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_2"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_2"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_3"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_3"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_3"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_4"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_4"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_4"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_7"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_7"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_7"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_11"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_11"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_11"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_12"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_12"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_12"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_15"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_15"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_15"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_20"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_20"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_20"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_21"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_21"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_21"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_2_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_2_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_2_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_3_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_3_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_3_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_4_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_4_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_4_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_7_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_7_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_7_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_11_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_11_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_11_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_12_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_12_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_12_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_15_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_15_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_15_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_20_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_20_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_20_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_21_delta"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_21_delta"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_21_delta"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_2_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_2_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_2_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_3_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_3_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_3_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_4_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_4_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_4_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_7_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_7_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_7_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_11_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_11_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_11_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_12_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_12_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_12_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_15_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_15_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_15_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_20_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_20_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_20_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AND
           coalesce(json_type(json_extract(p, '$."sensor_21_rollmean_5"')) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') OR (json_type(json_extract(p, '$."sensor_21_rollmean_5"')) = 'VARCHAR' AND regexp_matches(json_extract_string(p, '$."sensor_21_rollmean_5"'), '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')), false) AS accepted,
           TRY_CAST(trim(json_extract_string(p, '$."sensor_2"')) AS DOUBLE) AS v_sensor_2, TRY_CAST(trim(json_extract_string(p, '$."sensor_3"')) AS DOUBLE) AS v_sensor_3, TRY_CAST(trim(json_extract_string(p, '$."sensor_4"')) AS DOUBLE) AS v_sensor_4, TRY_CAST(trim(json_extract_string(p, '$."sensor_7"')) AS DOUBLE) AS v_sensor_7, TRY_CAST(trim(json_extract_string(p, '$."sensor_11"')) AS DOUBLE) AS v_sensor_11, TRY_CAST(trim(json_extract_string(p, '$."sensor_12"')) AS DOUBLE) AS v_sensor_12, TRY_CAST(trim(json_extract_string(p, '$."sensor_15"')) AS DOUBLE) AS v_sensor_15, TRY_CAST(trim(json_extract_string(p, '$."sensor_20"')) AS DOUBLE) AS v_sensor_20, TRY_CAST(trim(json_extract_string(p, '$."sensor_21"')) AS DOUBLE) AS v_sensor_21, TRY_CAST(trim(json_extract_string(p, '$."sensor_2_delta"')) AS DOUBLE) AS v_sensor_2_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_3_delta"')) AS DOUBLE) AS v_sensor_3_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_4_delta"')) AS DOUBLE) AS v_sensor_4_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_7_delta"')) AS DOUBLE) AS v_sensor_7_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_11_delta"')) AS DOUBLE) AS v_sensor_11_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_12_delta"')) AS DOUBLE) AS v_sensor_12_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_15_delta"')) AS DOUBLE) AS v_sensor_15_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_20_delta"')) AS DOUBLE) AS v_sensor_20_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_21_delta"')) AS DOUBLE) AS v_sensor_21_delta, TRY_CAST(trim(json_extract_string(p, '$."sensor_2_rollmean_5"')) AS DOUBLE) AS v_sensor_2_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_3_rollmean_5"')) AS DOUBLE) AS v_sensor_3_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_4_rollmean_5"')) AS DOUBLE) AS v_sensor_4_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_7_rollmean_5"')) AS DOUBLE) AS v_sensor_7_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_11_rollmean_5"')) AS DOUBLE) AS v_sensor_11_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_12_rollmean_5"')) AS DOUBLE) AS v_sensor_12_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_15_rollmean_5"')) AS DOUBLE) AS v_sensor_15_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_20_rollmean_5"')) AS DOUBLE) AS v_sensor_20_rollmean_5, TRY_CAST(trim(json_extract_string(p, '$."sensor_21_rollmean_5"')) AS DOUBLE) AS v_sensor_21_rollmean_5
    FROM parsed
)
SELECT request_id, received_at, accepted,
       CASE WHEN accepted THEN v_sensor_2 END AS sensor_2,
       CASE WHEN accepted THEN v_sensor_3 END AS sensor_3,
       CASE WHEN accepted THEN v_sensor_4 END AS sensor_4,
       CASE WHEN accepted THEN v_sensor_7 END AS sensor_7,
       CASE WHEN accepted THEN v_sensor_11 END AS sensor_11,
       CASE WHEN accepted THEN v_sensor_12 END AS sensor_12,
       CASE WHEN accepted THEN v_sensor_15 END AS sensor_15,
       CASE WHEN accepted THEN v_sensor_20 END AS sensor_20,
       CASE WHEN accepted THEN v_sensor_21 END AS sensor_21,
       CASE WHEN accepted THEN v_sensor_2_delta END AS sensor_2_delta,
       CASE WHEN accepted THEN v_sensor_3_delta END AS sensor_3_delta,
       CASE WHEN accepted THEN v_sensor_4_delta END AS sensor_4_delta,
       CASE WHEN accepted THEN v_sensor_7_delta END AS sensor_7_delta,
       CASE WHEN accepted THEN v_sensor_11_delta END AS sensor_11_delta,
       CASE WHEN accepted THEN v_sensor_12_delta END AS sensor_12_delta,
       CASE WHEN accepted THEN v_sensor_15_delta END AS sensor_15_delta,
       CASE WHEN accepted THEN v_sensor_20_delta END AS sensor_20_delta,
       CASE WHEN accepted THEN v_sensor_21_delta END AS sensor_21_delta,
       CASE WHEN accepted THEN v_sensor_2_rollmean_5 END AS sensor_2_rollmean_5,
       CASE WHEN accepted THEN v_sensor_3_rollmean_5 END AS sensor_3_rollmean_5,
       CASE WHEN accepted THEN v_sensor_4_rollmean_5 END AS sensor_4_rollmean_5,
       CASE WHEN accepted THEN v_sensor_7_rollmean_5 END AS sensor_7_rollmean_5,
       CASE WHEN accepted THEN v_sensor_11_rollmean_5 END AS sensor_11_rollmean_5,
       CASE WHEN accepted THEN v_sensor_12_rollmean_5 END AS sensor_12_rollmean_5,
       CASE WHEN accepted THEN v_sensor_15_rollmean_5 END AS sensor_15_rollmean_5,
       CASE WHEN accepted THEN v_sensor_20_rollmean_5 END AS sensor_20_rollmean_5,
       CASE WHEN accepted THEN v_sensor_21_rollmean_5 END AS sensor_21_rollmean_5
FROM checked
