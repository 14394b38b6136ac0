-- Audited lines of registered invoices with lookup ids.
WITH every AS (
  SELECT 'SALES' AS kind, path, row_no AS line_no, invoice_type, invoice_id, reference AS order_key,
         date_added AS line_date, source AS origin, destination AS dest, charge AS billed, calculated AS expected,
         rate_matched, tor_matched AS order_matched
  FROM sales_invoice_audit
  UNION ALL
  SELECT 'CONSIGNMENT', path, row_no, invoice_type, invoice_id, reference, delivery_date, source, destination,
         base_charges + fuel_charges, pallet_calculated + carton_calculated, rate_matched, tor_matched
  FROM consignment_invoice_audit
  UNION ALL
  SELECT 'LINEHAUL', l.path, line_no, invoice_type, l.invoice_id, replace(consignment_no, 'PB', ''), h.invoice_date,
         source_state, dest_state, excl_gst, calculated, rate_matched, tor_matched
  FROM linehaul_invoice_audit l JOIN linehaul_invoice_header h USING (path)
  UNION ALL
  SELECT 'PARCEL', path, row_no, invoice_type, invoice_id, article_id, billing_date, from_state, to_state, amt_incl_tax,
         calculated_amt_incl_tax, rate_matched, article_id_matched
  FROM parcel_invoice_audit),
states AS (SELECT unnest(['NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'NT', 'ACT']) AS code, generate_subscripts(['', '', '', '', '', '', '', ''], 1) AS id)
SELECT e.kind, e.path, e.line_no, CASE e.invoice_type WHEN 'COLDCHAIN' THEN 1 WHEN 'LINEHAUL' THEN 2 ELSE 3 END AS carrier_id,
       e.invoice_id, e.order_key, e.line_date, o.id AS origin_state_id, d.id AS dest_state_id,
       e.billed::DECIMAL(18,4) AS billed, e.expected::DECIMAL(18,4) AS expected, e.rate_matched, e.order_matched
FROM every e JOIN invoice_register r ON r.invoice_path = e.path AND r.invoice_type = e.invoice_type
LEFT JOIN states o ON o.code = e.origin LEFT JOIN states d ON d.code = e.dest
