-- Twenty stores with the largest overcharge on rated, order-matched lines.
WITH g AS (SELECT reference AS k, (base_charges + fuel_charges) - (pallet_calculated + carton_calculated) AS gap
      FROM consignment_invoice_audit cons WHERE rate_matched AND tor_matched
      UNION ALL
      SELECT replace(consignment_no, 'PB', ''), excl_gst - calculated FROM linehaul_invoice_audit lh
      WHERE rate_matched AND NOT is_demurraged AND tor_matched),
s AS (SELECT tor.store_name, coalesce(sum(gap) FILTER (WHERE gap > 0), 0)::DECIMAL(18,4) AS overcharge,
             count(*)::BIGINT AS lines
      FROM g JOIN transfer_order_lookup tor ON tor.tor_no = g.k GROUP BY tor.store_name),
r AS (SELECT row_number() OVER (ORDER BY overcharge DESC, store_name ASC) AS rank, * FROM s)
SELECT rank::INTEGER AS rank, store_name, overcharge, lines FROM r WHERE rank <= 20
