-- Audited consignments: store card hit by suburb containment, pallet and
-- zoned carton prices, transfer order and route matched.
WITH l AS (SELECT lines.*, h.invoice_id, coalesce(upper(suburb), '') AS s
      FROM consignment_line_extract lines JOIN cold_chain_invoice_header h USING (path) WHERE h.invoice_id IS NOT NULL),
hits AS (SELECT s, count(card.card_row) AS n, arg_min(card.zone, card.card_row) AS zone,
                arg_min(card.pallet_rate, card.card_row) AS pallet_rate
         FROM (SELECT DISTINCT s FROM l) d LEFT JOIN store_rate_card_load card ON contains(card.store_name, d.s)
         GROUP BY s),
x AS (SELECT l.*, hits.n, hits.zone AS hit_zone, hits.pallet_rate FROM l JOIN hits USING (s)),
y AS (SELECT x.*,
        CASE WHEN n = 1 THEN hit_zone ELSE '' END AS zone,
        CASE WHEN n = 1 THEN (pallet_count * pallet_rate)::DECIMAL(18,4) ELSE 0 END AS pallet_calculated,
        CASE WHEN n <> 1 THEN 0
             WHEN hit_zone NOT IN ('ZONE 1', 'ZONE 2', 'ZONE 3') OR hit_zone IS NULL THEN 0
             WHEN carton_count IS NULL THEN NULL
             ELSE (WITH t(lo, cap) AS (SELECT CASE hit_zone WHEN 'ZONE 1' THEN 45 WHEN 'ZONE 2' THEN 55 ELSE 65 END,
                                              CASE hit_zone WHEN 'ZONE 1' THEN 90 WHEN 'ZONE 2' THEN 100 ELSE 110 END)
                   SELECT CASE WHEN carton_count <= 6 THEN lo
                               WHEN carton_count <= 21 THEN lo + 3 * (carton_count - 6)
                               WHEN carton_count <= 30 THEN cap
                               ELSE cap + 3 * (carton_count - 30) END FROM t)
        END::DECIMAL(18,4) AS carton_calculated
      FROM x)
SELECT 'COLDCHAIN' AS invoice_type, y.invoice_id, y.path, y.row_no, y.reference, y.customer_name, y.suburb,
       y.delivery_date, y.carton_count, y.pallet_count, y.charge_description, y.base_charges, y.fuel_charges,
       y.pallet_calculated, y.carton_calculated, y.zone, n >= 1 AS rate_matched,
       coalesce(tor.known, false) AS tor_matched,
       coalesce(tor.known, false) AND coalesce(contains(y.s, tor.store_name), false) AS route_matched,
       CASE WHEN coalesce(tor.known, false) THEN tor.source ELSE '' END AS source,
       CASE WHEN coalesce(tor.known, false) THEN tor.dest_state ELSE '' END AS destination,
       '' AS description
FROM y LEFT JOIN transfer_order_lookup tor ON y.reference = tor.tor_no
