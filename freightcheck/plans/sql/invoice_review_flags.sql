-- Per audited path: lines failing their carrier's review rule.
WITH lh2 AS (SELECT lh.*, c.amount_ok, c.measures_ok FROM linehaul_invoice_audit lh JOIN linehaul_line_clean c USING (path, line_no)),
pcode AS (SELECT DISTINCT p.postcode FROM (SELECT from_postal_code AS postcode FROM parcel_invoice_audit parcel UNION SELECT to_postal_code FROM parcel_invoice_audit parcel) p
          JOIN postcode_area_ranges pa ON p.postcode BETWEEN pa.lo AND pa.hi),
allf AS (
  SELECT path, invoice_type, invoice_id, row_no AS pos,
    coalesce(NOT rate_matched OR NOT tor_matched OR NOT coalesce(abs(charge - calculated) <= 0.01, false), true) AS f
  FROM sales_invoice_audit sales
  UNION ALL
  SELECT path, invoice_type, invoice_id, row_no,
    coalesce(NOT rate_matched OR NOT tor_matched OR NOT route_matched
      OR coalesce(abs(round(pallet_calculated + carton_calculated, 2) - (base_charges + fuel_charges)) >= 0.01, false), true)
  FROM consignment_invoice_audit cons
  UNION ALL
  SELECT path, invoice_type, invoice_id, line_no,
    coalesce(NOT amount_ok OR (NOT is_demurraged AND NOT measures_ok) OR (NOT rate_matched AND NOT is_demurraged)
      OR NOT tor_matched OR NOT route_matched OR coalesce(abs(calculated - excl_gst) >= 0.01, false), true)
  FROM lh2
  UNION ALL
  SELECT path, invoice_type, invoice_id, row_no,
    coalesce(from_postal_code IS NULL
      OR from_postal_code NOT IN (SELECT postcode FROM pcode) OR to_postal_code IS NULL
      OR to_postal_code NOT IN (SELECT postcode FROM pcode)
      OR NOT article_id_matched
      OR NOT coalesce(abs(amt_incl_tax - calculated_amt_incl_tax) <= 0.01, false)
      OR NOT coalesce(abs(amt_excl_tax - calculated_amt_excl_tax) <= 0.01, false), true)
  FROM parcel_invoice_audit parcel),
flags AS (SELECT path, min(invoice_type) AS invoice_type, arg_min(invoice_id, pos) AS invoice_id,
                 count(*) FILTER (WHERE f) AS flagged_lines, count(*) FILTER (WHERE f) > 0 AS needs_review
          FROM allf GROUP BY path)
SELECT path, invoice_type, invoice_id, flagged_lines::BIGINT AS flagged_lines, needs_review FROM flags
