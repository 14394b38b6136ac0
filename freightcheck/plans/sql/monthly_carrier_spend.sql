-- Billed and re-priced spend per line kind and month over rated lines.
WITH l AS (SELECT 'SALES' AS kind, date_added AS d, charge AS b, calculated AS e FROM sales_invoice_audit sales WHERE rate_matched
      UNION ALL SELECT 'CONSIGNMENT', delivery_date, base_charges + fuel_charges, pallet_calculated + carton_calculated
      FROM consignment_invoice_audit cons WHERE rate_matched
      UNION ALL SELECT 'LINEHAUL', h.invoice_date, excl_gst, calculated FROM linehaul_invoice_audit lh JOIN linehaul_invoice_header h USING (path)
      WHERE rate_matched AND NOT is_demurraged
      UNION ALL SELECT 'PARCEL', billing_date, amt_incl_tax, calculated_amt_incl_tax FROM parcel_invoice_audit parcel WHERE rate_matched)
SELECT kind, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS lines,
       round(coalesce(sum(b), 0), 2)::DECIMAL(18,4) AS billed, round(coalesce(sum(e), 0), 2)::DECIMAL(18,4) AS expected,
       round(coalesce(sum(b), 0) - coalesce(sum(e), 0), 2)::DECIMAL(18,4) AS gap
FROM l WHERE d IS NOT NULL GROUP BY ALL
