WITH available AS (
    SELECT * FROM {{station_catalog}} c WHERE station_id IN (SELECT station_id FROM {{listed_station_ids}} l)
), pairs AS (
    SELECT p.location_id, s.station_id, s.line_id, s.name, s.state, s.lat, s.lon, s.height_m,
           least(greatest(pow(sin(radians(s.lat - p.lat) / 2), 2)
                 + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2), 0.0), 1.0) AS a
    FROM locations p, available s
    WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
), ranked AS (
    SELECT *, 2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km FROM pairs
)
SELECT location_id, station_id, name, state, lat, lon, height_m, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY distance_km, station_id, line_id) AS rn FROM ranked) r
WHERE rn = 1
