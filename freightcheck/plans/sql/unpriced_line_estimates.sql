-- Billed lines without a price, with the median of what comparable priced lines bill.
WITH suburbs AS (SELECT s, (SELECT count(*) FROM store_rate_card_load WHERE contains(store_name, s)) AS hits
                 FROM (SELECT DISTINCT upper(coalesce(suburb, '')) AS s FROM consignment_invoice_audit)),
weighed AS (SELECT *, CASE WHEN weight IS NOT NULL AND cube IS NOT NULL THEN greatest(weight * 1000, cube * 250) END AS kg
            FROM linehaul_invoice_audit WHERE NOT is_demurraged),
every AS (
  SELECT 'CONSIGNMENT' AS kind, path, row_no AS line_no, base_charges + fuel_charges AS billed, hits = 1 AS priced,
         [coalesce(carton_count, -1), coalesce(pallet_count, -1)]::DOUBLE[] AS alike, 1::DOUBLE AS size
  FROM consignment_invoice_audit JOIN suburbs ON s = upper(coalesce(suburb, ''))
  UNION ALL
  SELECT 'LINEHAUL', path, line_no, excl_gst, rate_matched AND coalesce(kg > 0, false),
         CASE WHEN kg > 0 THEN (SELECT [max(break_no)] FROM linehaul_rate_card_load WHERE kg BETWEEN lo AND hi HAVING count(*) > 0) END, kg
  FROM weighed
  UNION ALL
  SELECT 'PARCEL', path, row_no, amt_incl_tax, rate_matched AND coalesce(calculated_amt_incl_tax > 0, false), [ceil(billed_weight)], 1
  FROM parcel_invoice_audit),
usual AS (SELECT kind, alike, count(*) AS n, median(billed::DOUBLE / size) AS price FROM every
          WHERE priced AND billed IS NOT NULL GROUP BY ALL)
SELECT e.kind, e.path, e.line_no, e.billed::DECIMAL(18,4) AS billed, coalesce(u.n, 0) AS comparable_lines,
       u.price * e.size AS estimate, e.billed::DOUBLE - u.price * e.size AS excess
FROM every e LEFT JOIN usual u ON u.kind = e.kind AND u.alike = e.alike WHERE NOT e.priced AND e.billed IS NOT NULL
