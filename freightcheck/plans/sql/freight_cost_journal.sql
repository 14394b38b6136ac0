-- Billed cost of each released invoice by the store of its lines' orders.
WITH lines AS (
  SELECT path, invoice_type, charge AS billed, CASE WHEN tor_matched THEN reference END AS tor_no FROM sales_invoice_audit
  UNION ALL SELECT path, invoice_type, base_charges + fuel_charges, CASE WHEN tor_matched THEN reference END FROM consignment_invoice_audit
  UNION ALL SELECT path, invoice_type, excl_gst, CASE WHEN tor_matched THEN replace(consignment_no, 'PB', '') END FROM linehaul_invoice_audit
  UNION ALL SELECT path, invoice_type, amt_incl_tax, NULL FROM parcel_invoice_audit)
SELECT date_trunc('month', p.approved_at)::DATE AS month, p.invoice_path, p.invoice_type, p.invoice_id, t.to_code AS store_no,
       count(*) AS line_count, coalesce(sum(l.billed), 0)::DECIMAL(18,4) AS amount
FROM payment_run p JOIN lines l ON l.path = p.invoice_path AND l.invoice_type = p.invoice_type
LEFT JOIN transfer_order_lookup t ON t.tor_no = l.tor_no
WHERE p.released GROUP BY ALL
