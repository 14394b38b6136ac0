-- Exported transfer orders no audited line refers to.
WITH keyed AS (
  SELECT 'SALES' AS kind, path, reference AS order_key, charge AS billed, tor_matched FROM sales_invoice_audit sales
  UNION ALL SELECT 'CONSIGNMENT', path, reference, base_charges + fuel_charges, tor_matched FROM consignment_invoice_audit cons
  UNION ALL SELECT 'LINEHAUL', path, replace(consignment_no, 'PB', ''), excl_gst, tor_matched FROM linehaul_invoice_audit lh)
SELECT tor_no, count(*)::BIGINT AS export_rows, min(try_strptime(shipment_date, '%Y-%m-%d'))::DATE AS first_shipment_date
FROM transfer_orders WHERE tor_no NOT IN (SELECT order_key FROM keyed WHERE order_key IS NOT NULL)
GROUP BY tor_no
