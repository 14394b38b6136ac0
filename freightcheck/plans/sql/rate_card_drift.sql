-- Rate-card entries with the median of billed over agreed price.
WITH areas AS (SELECT postcode, arg_min(area, area_row) AS area
               FROM (SELECT area, area_row, unnest(generate_series(lo, hi)) AS postcode FROM postcode_area_ranges)
               GROUP BY postcode),
priced AS (
  SELECT 'COLDCHAIN' AS carrier, (SELECT any_value(store_name) FROM store_rate_card_load WHERE contains(store_name, upper(coalesce(suburb, '')))) AS entry,
         base_charges + fuel_charges AS billed, pallet_calculated + carton_calculated AS expected
  FROM consignment_invoice_audit WHERE rate_matched
  UNION ALL
  SELECT 'LINEHAUL', dest_postal_code || '/' || (
           SELECT max(break_no) FROM linehaul_rate_card_load
           WHERE postcode = dest_postal_code AND greatest(weight * 1000, cube * 250) BETWEEN lo AND hi), excl_gst, calculated
  FROM linehaul_invoice_audit WHERE rate_matched AND NOT is_demurraged
  UNION ALL
  SELECT 'PARCEL', z.state_type || ',' || z.lodgement || ',' || z.origin_area, amt_incl_tax, calculated_amt_incl_tax
  FROM parcel_invoice_audit JOIN areas o ON o.postcode = from_postal_code JOIN areas d ON d.postcode = to_postal_code
  JOIN parcel_zone_matrix z ON z.origin_area = o.area AND z.dest_area = d.area WHERE rate_matched)
SELECT carrier, entry, count(*) AS line_count, count(*) FILTER (abs(billed - expected) > 0.01) AS off_count,
       median(billed::DOUBLE / expected::DOUBLE) AS billed_factor
FROM priced WHERE billed IS NOT NULL AND expected > 0 GROUP BY ALL
