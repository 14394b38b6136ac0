-- Items on invoice lines that the rate cards lack.
WITH areas AS (SELECT postcode, arg_min(area, area_row) AS area
               FROM (SELECT area, area_row, unnest(generate_series(lo, hi)) AS postcode FROM postcode_area_ranges)
               GROUP BY postcode),
complete AS (
  SELECT origin_area, dest_area FROM parcel_zone_matrix JOIN parcel_rate_rows USING (state_type, lodgement, origin_area)
  WHERE gst_inclusive IN (0, 1) GROUP BY ALL HAVING count(DISTINCT gst_inclusive) = 2),
seen AS (
  SELECT 'COLDCHAIN' AS carrier, 'STORE' AS kind, trim(upper(suburb), ' ') AS item, path, row_no FROM consignment_line_extract
  WHERE trim(suburb, ' ') <> ''
    AND NOT EXISTS (SELECT 1 FROM store_rate_card_load c WHERE contains(c.store_name, trim(upper(suburb), ' ')))
  UNION ALL
  SELECT 'LINEHAUL', 'POSTCODE', dest_postal_code::VARCHAR, path, line_no FROM linehaul_line_clean
  WHERE NOT is_demurrage AND dest_postal_code IS NOT NULL
    AND dest_postal_code NOT IN (SELECT postcode FROM linehaul_rate_card_load WHERE postcode IS NOT NULL)
  UNION ALL
  SELECT 'PARCEL', 'POSTCODE', postcode::VARCHAR, path, row_no
  FROM (SELECT path, row_no, from_postal_code AS postcode FROM parcel_line_extract
        UNION SELECT path, row_no, to_postal_code FROM parcel_line_extract)
  WHERE postcode IS NOT NULL AND postcode NOT IN (SELECT postcode FROM areas)
  UNION ALL
  SELECT 'PARCEL', 'AREA_PAIR', o.area || ' > ' || d.area, path, row_no
  FROM parcel_line_extract JOIN areas o ON o.postcode = from_postal_code JOIN areas d ON d.postcode = to_postal_code
  WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.origin_area = o.area AND c.dest_area = d.area))
SELECT carrier, kind, item, count(*) AS line_count, count(DISTINCT path) AS invoice_count FROM seen GROUP BY ALL
