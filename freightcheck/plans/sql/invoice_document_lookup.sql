-- Stored original of each accepted upload with its media type.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at, upload_id) AS k
                          FROM landing_files) WHERE k = 1)
SELECT path, upload_id, n_bytes,
       CASE WHEN contains(path, '.') THEN split_part(path, '.', -1) ELSE '' END AS extension,
       'application/' || CASE WHEN contains(path, '.') THEN split_part(path, '.', -1) ELSE '' END AS content_type
FROM a
