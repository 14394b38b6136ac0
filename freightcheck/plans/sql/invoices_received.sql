-- Every registered invoice with carrier, total, upload date and current status.
SELECT r.invoice_path, r.vendor, r.invoice_id, r.invoice_type AS supplier, r.total,
       (r.uploaded_at AT TIME ZONE 'UTC')::DATE AS uploaded_date, c.status
FROM invoice_register r JOIN invoice_status_apply c USING (invoice_path)
