-- Open orders of each lane and month at the mean cost of the lane's billed orders.
WITH keyed AS (
  SELECT reference AS k, charge AS billed, tor_matched FROM sales_invoice_audit
  UNION ALL SELECT reference, base_charges + fuel_charges, tor_matched FROM consignment_invoice_audit
  UNION ALL SELECT replace(consignment_no, 'PB', ''), excl_gst, tor_matched FROM linehaul_invoice_audit),
costs AS (SELECT k, coalesce(sum(billed), 0) AS cost FROM keyed WHERE tor_matched GROUP BY k),
lanes AS (SELECT source, dest_state, count(*) AS n, sum(cost) AS cost
          FROM costs JOIN transfer_order_lookup ON tor_no = k WHERE known GROUP BY ALL),
opened AS (SELECT t.source, t.dest_state, date_trunc('month', u.first_shipment_date)::DATE AS month, count(*) AS n
           FROM unbilled_transfer_orders u JOIN transfer_order_lookup t USING (tor_no) WHERE known GROUP BY ALL)
SELECT o.source, o.dest_state, o.month, o.n AS open_orders, coalesce(l.n, 0) AS billed_orders,
       ((200 * (l.cost * 10000)::HUGEINT + 10000 * l.n) // (20000 * l.n) / 100)::DECIMAL(18,4) AS mean_cost,
       ((200 * o.n * (l.cost * 10000)::HUGEINT + 10000 * l.n) // (20000 * l.n) / 100)::DECIMAL(18,4) AS accrual
FROM opened o LEFT JOIN lanes l ON l.source IS NOT DISTINCT FROM o.source AND l.dest_state IS NOT DISTINCT FROM o.dest_state
