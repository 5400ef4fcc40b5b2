WITH series AS (SELECT DISTINCT source_file, unit FROM {{complete_features}} c),
n AS (SELECT count(*) AS n FROM series),
k AS (SELECT floor(0.8 * n) AS k FROM n),
ranked AS (SELECT source_file, unit, row_number() OVER (ORDER BY source_file, unit) AS r FROM series)
SELECT c.source_file, c.unit, c.cycle, CASE WHEN r.r <= (SELECT k FROM k) THEN 'train' ELSE 'test' END AS split
FROM {{complete_features}} c JOIN ranked r USING (source_file, unit)
