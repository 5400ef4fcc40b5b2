SELECT station_id, archive_name, locations, archive_name IN (SELECT a.archive_name FROM station_archives a) AS landed
FROM (
    SELECT station_id, printf('stundenwerte_TU_%05d_akt.zip', station_id) AS archive_name, count(*)::BIGINT AS locations
    FROM {{nearest_station}} n
    GROUP BY station_id
) needed
