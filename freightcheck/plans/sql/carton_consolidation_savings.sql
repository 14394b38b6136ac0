-- Carton cost of a store's consignments of one day, sent one by one and as one.
WITH days AS (
  SELECT c.store_name, l.delivery_date, l.zone, count(*) AS consignments, sum(l.carton_count)::DECIMAL(18,4) AS cartons,
         sum(l.carton_calculated)::DECIMAL(18,4) AS separate_cost
  FROM consignment_invoice_audit l JOIN store_rate_card_load c ON contains(c.store_name, upper(coalesce(l.suburb, '')))
  WHERE l.zone IN ('ZONE 1', 'ZONE 2', 'ZONE 3') AND l.delivery_date IS NOT NULL AND l.carton_count IS NOT NULL
  GROUP BY ALL HAVING count(*) > 1),
costs AS (
  SELECT *, (10 * zone[6:]::INTEGER + CASE WHEN cartons <= 6 THEN 35 WHEN cartons <= 21 THEN 35 + 3 * (cartons - 6)
                                           WHEN cartons <= 30 THEN 80 ELSE 80 + 3 * (cartons - 30) END)::DECIMAL(18,4) AS combined_cost
  FROM days)
SELECT store_name, delivery_date, consignments, cartons, separate_cost, combined_cost, separate_cost - combined_cost AS saving FROM costs
