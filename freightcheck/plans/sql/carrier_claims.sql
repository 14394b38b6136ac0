-- Lines billed above their price, or billed again, with the amount to reclaim.
WITH credits AS (SELECT path, line_no FROM linehaul_line_extract WHERE contains(excl_gst, '-') OR contains(excl_gst, '−')),
misread AS (SELECT path, row_no FROM sales_invoice_audit WHERE regexp_matches(charge_description, '[0-9],[0-9]')),
waiting AS (SELECT path, line_no FROM linehaul_invoice_audit WHERE is_demurraged),
lines AS (
  SELECT s.*, r.invoice_type, (r.uploaded_at, s.path, s.line_no) AS place
  FROM audited_line_store s JOIN invoice_register r ON r.invoice_path = s.path
  WHERE rate_matched AND billed > 0 AND expected > 0
    AND NOT (kind = 'LINEHAUL' AND (s.path, s.line_no) IN (SELECT (path, line_no) FROM credits UNION ALL SELECT (path, line_no) FROM waiting))
    AND NOT (kind = 'SALES' AND (s.path, s.line_no) IN (SELECT (path, row_no) FROM misread))),
judged AS (
  SELECT *, CASE WHEN order_key <> '' AND place > min(place) OVER (PARTITION BY kind, order_key) THEN 'BILLED AGAIN'
                 WHEN billed - expected > 0.01 THEN 'OVERCHARGED' END AS reason
  FROM lines)
SELECT kind, path, line_no, invoice_type, invoice_id, order_key, reason, billed, expected,
       (CASE reason WHEN 'BILLED AGAIN' THEN billed ELSE billed - expected END)::DECIMAL(18,4) AS claim
FROM judged WHERE reason IS NOT NULL
