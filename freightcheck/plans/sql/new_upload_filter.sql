-- The first upload of each path by upload time, then upload id.
SELECT upload_id, path, invoice_type, uploaded_at, n_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at, upload_id) AS k FROM landing_files)
WHERE k = 1
