-- Transfer orders billed on more than one matched line.
WITH keyed AS (
  SELECT 'SALES' AS kind, path, reference AS order_key, charge AS billed, tor_matched FROM sales_invoice_audit sales
  UNION ALL SELECT 'CONSIGNMENT', path, reference, base_charges + fuel_charges, tor_matched FROM consignment_invoice_audit cons
  UNION ALL SELECT 'LINEHAUL', path, replace(consignment_no, 'PB', ''), excl_gst, tor_matched FROM linehaul_invoice_audit lh)
SELECT order_key AS tor_no, count(*)::BIGINT AS line_count, count(DISTINCT path)::BIGINT AS invoice_count,
       list_sort(list_distinct(list(kind))) AS kinds, sum(billed)::DECIMAL(18,4) AS billed_total
FROM keyed WHERE tor_matched GROUP BY order_key HAVING count(*) >= 2
