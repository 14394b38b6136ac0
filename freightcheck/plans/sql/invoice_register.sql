-- One register row per accepted invoice upload with a readable header.
WITH heads AS (SELECT path, invoice_id, total, 'COLDCHAIN' AS invoice_type FROM cold_chain_invoice_header ch
          UNION ALL SELECT path, invoice_id, total, 'LINEHAUL' FROM linehaul_invoice_header lhh
          UNION ALL SELECT path, invoice_id, total, 'PARCEL' FROM parcel_invoice_header ph),
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY uploaded_at, upload_id) AS k
                       FROM landing_files) WHERE k = 1),
register AS (
  SELECT acc.path AS invoice_path, acc.invoice_type, heads.invoice_id, heads.total::DECIMAL(18,4) AS total,
         acc.uploaded_at, 'RETAILER' AS vendor,
         CASE WHEN coalesce(flags.needs_review, false) THEN 'PERMISSION' ELSE 'PENDING' END AS status
  FROM acc JOIN heads ON heads.path = acc.path AND heads.invoice_type = acc.invoice_type
  LEFT JOIN invoice_review_flags flags ON flags.path = acc.path
  WHERE acc.invoice_type IN ('COLDCHAIN', 'LINEHAUL', 'PARCEL') AND heads.invoice_id IS NOT NULL)
SELECT * FROM register
