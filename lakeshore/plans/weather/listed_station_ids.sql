SELECT DISTINCT CAST(id AS INTEGER) AS station_id
FROM (SELECT unnest(regexp_extract_all(html, 'stundenwerte_TU_(\d{5})_akt\.zip', 1)) AS id FROM archive_listing) m
