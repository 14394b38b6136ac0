-- Each registered invoice's status after its latest valid review decision.
WITH upd AS (SELECT DISTINCT ON (update_id) update_id, invoice_type, invoice_id, upper(trim(status)) AS status, updated_at
        FROM status_updates),
latest AS (SELECT invoice_type, invoice_id, arg_max(status, (updated_at, update_id)) AS status,
                  max(updated_at) AS status_updated_at
           FROM upd WHERE status IN ('PENDING', 'PERMISSION', 'APPROVED', 'REJECTED')
           GROUP BY invoice_type, invoice_id),
current AS (SELECT r.invoice_path, r.invoice_type, r.invoice_id, coalesce(latest.status, r.status) AS status,
                   latest.status_updated_at
            FROM invoice_register r LEFT JOIN latest USING (invoice_type, invoice_id))
SELECT * FROM current
