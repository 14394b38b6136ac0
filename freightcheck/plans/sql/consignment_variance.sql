-- Per cold-chain invoice: consignment summary.
WITH per AS (
  SELECT path,
         bool_or(NOT coalesce(tor_matched, false)) AS tor_missing,
         bool_or(NOT coalesce(route_matched, false)) AS route_missing,
         count(*) FILTER (WHERE coalesce(abs((base_charges + fuel_charges) - (pallet_calculated + carton_calculated)) <= 0.01, false) AND route_matched AND tor_matched) AS matched,
         count(*) FILTER (WHERE true) AS counted,
         sum(CASE WHEN rate_matched THEN (base_charges + fuel_charges) END) AS total,
         sum(CASE WHEN rate_matched AND (base_charges + fuel_charges) - (pallet_calculated + carton_calculated) > 0 THEN (base_charges + fuel_charges) - (pallet_calculated + carton_calculated) END) AS over,
         sum(CASE WHEN rate_matched AND (base_charges + fuel_charges) - (pallet_calculated + carton_calculated) < 0 THEN (pallet_calculated + carton_calculated) - (base_charges + fuel_charges) END) AS under
  FROM consignment_invoice_audit GROUP BY path)
SELECT r.invoice_type, r.invoice_id, r.invoice_path,
       CASE WHEN coalesce(tor_missing, false) THEN 'TOR Not found' ELSE 'TOR FOUND' END AS tor_status,
       CASE WHEN coalesce(route_missing, false) THEN 'Not Matched ' ELSE 'Matched' END AS delivery_route,
       coalesce(matched, 0)::BIGINT AS matched_line_items, coalesce(counted, 0)::BIGINT AS total_line_items,
       round(coalesce(per.total, 0), 2)::DECIMAL(18,4) AS total_amount,
       round(coalesce(over, 0), 2)::DECIMAL(18,4) AS over_charged,
       round(coalesce(under, 0), 2)::DECIMAL(18,4) AS under_charged
FROM invoice_register r LEFT JOIN per ON per.path = r.invoice_path
WHERE r.invoice_type = 'COLDCHAIN'
