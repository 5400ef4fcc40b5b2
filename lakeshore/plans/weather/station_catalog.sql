WITH stripped AS (
    SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM station_list
), split AS (
    SELECT line_id, string_split_regex(s, '\s+') AS tok
    FROM stripped
    WHERE s <> '' AND NOT starts_with(s, 'Stations_id') AND NOT starts_with(s, '-----------')
), typed AS (
    SELECT line_id,
           TRY_CAST(trunc(TRY_CAST(tok[1] AS DOUBLE)) AS INTEGER) AS station_id,
           tok[2] AS from_date,
           tok[3] AS to_date,
           TRY_CAST(trunc(TRY_CAST(tok[4] AS DOUBLE)) AS INTEGER) AS height_m,
           TRY_CAST(tok[5] AS DOUBLE) AS lat,
           TRY_CAST(tok[6] AS DOUBLE) AS lon,
           array_to_string(tok[7:len(tok) - 2], ' ') AS name,
           tok[len(tok) - 1] AS state,
           tok[len(tok)] AS release
    FROM split
    WHERE len(tok) >= 8
)
SELECT * FROM typed WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
