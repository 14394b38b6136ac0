-- The periods in which each invoice had a status.
WITH updates AS (SELECT DISTINCT ON (update_id) * REPLACE (upper(trim(status)) AS status) FROM status_updates),
steps AS (
  SELECT invoice_path, invoice_type, invoice_id, 0 AS later, NULL AS update_id, status, NULL AS moment, NULL AS who
  FROM invoice_register
  UNION ALL
  SELECT r.invoice_path, r.invoice_type, r.invoice_id, 1, u.update_id, u.status, u.updated_at, u.updated_by
  FROM invoice_register r JOIN updates u USING (invoice_type, invoice_id)
  WHERE u.status IN ('PENDING', 'PERMISSION', 'APPROVED', 'REJECTED')),
opened AS (SELECT * FROM steps
           QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY invoice_path ORDER BY later, moment, update_id))
SELECT invoice_path, invoice_type, invoice_id, (row_number() OVER w)::INTEGER AS period_no, status, moment AS valid_from,
       lead(moment) OVER w AS valid_to, who AS changed_by
FROM opened WINDOW w AS (PARTITION BY invoice_path ORDER BY later, moment, update_id)
