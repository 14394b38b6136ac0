-- Audited linehaul lines: chargeable weight break times postcode rate plus
-- the invoice month's fuel surcharge; demurrage accepted as billed; order and
-- route matched for readable lines.
WITH pcs AS (SELECT postcode FROM linehaul_rate_card_load card WHERE postcode IS NOT NULL GROUP BY postcode HAVING count(DISTINCT card_row) = 1),
x AS (
  SELECT r.path, r.line_no, r.collection_date, r.trip_code, r.consignment_no, r.origin, r.destination, r.dest_zone,
         r.goods_description, c.item_count, c.weight, c.cube, c.excl_gst, c.amount_ok, c.measures_ok,
         c.is_demurrage, c.dest_postal_code, c.order_key, h.invoice_id, h.invoice_date,
         c.amount_ok AND (c.is_demurrage OR c.measures_ok) AS readable,
         greatest(c.weight * 1000, c.cube * 250) AS kg
  FROM linehaul_line_extract r JOIN linehaul_line_clean c USING (path, line_no) JOIN linehaul_invoice_header h USING (path) WHERE h.invoice_id IS NOT NULL),
b AS (
  SELECT x.path, x.line_no, arg_max(card.rate, card.break_no) AS rate
  FROM x JOIN pcs ON pcs.postcode = x.dest_postal_code
  JOIN linehaul_rate_card_load card ON card.postcode = x.dest_postal_code AND card.lo <= x.kg AND x.kg <= card.hi
  WHERE x.readable AND NOT x.is_demurrage
  GROUP BY x.path, x.line_no),
y AS (
  SELECT x.*, b.line_no IS NOT NULL AS rate_matched, b.rate,
         CASE month(x.invoice_date) WHEN 3 THEN 6.42 WHEN 4 THEN 10.62 WHEN 5 THEN 8.61 WHEN 6 THEN 13.59
              ELSE 0 END AS pct
  FROM x LEFT JOIN b USING (path, line_no))
SELECT 'LINEHAUL' AS invoice_type, y.invoice_id, y.path, y.line_no, y.collection_date, y.trip_code,
       y.consignment_no, y.origin, y.destination, y.dest_zone, y.goods_description, y.item_count, y.weight,
       y.cube, y.excl_gst,
       CASE WHEN readable AND is_demurrage THEN excl_gst
            WHEN rate_matched THEN round(rate * kg * (1 + pct / 100), 2)::DECIMAL(18,4)
            ELSE 0 END AS calculated,
       rate_matched,
       readable AND coalesce(tor.known, false)
         AND coalesce(contains(upper(y.dest_zone), tor.store_name), false) AS route_matched,
       readable AND coalesce(tor.known, false) AS tor_matched,
       CASE WHEN readable AND coalesce(tor.known, false) THEN tor.source ELSE '' END AS source_state,
       CASE WHEN readable AND coalesce(tor.known, false) THEN tor.dest_state ELSE '' END AS dest_state,
       is_demurrage AS is_demurraged,
       CASE WHEN rate_matched THEN dest_postal_code END AS dest_postal_code
FROM y LEFT JOIN transfer_order_lookup tor ON y.order_key = tor.tor_no
