-- Linehaul cost of each store's pallets next to their price on the cold-chain card.
WITH stores AS (
  SELECT t.to_code AS store_no, t.store_name, count(*) AS line_count, sum(l.item_count)::DECIMAL(18,4) AS pallets,
         round(sum(l.calculated), 2)::DECIMAL(18,4) AS linehaul_cost
  FROM linehaul_invoice_audit l JOIN transfer_order_lookup t ON t.tor_no = replace(l.consignment_no, 'PB', '')
  WHERE l.rate_matched AND l.tor_matched AND NOT l.is_demurraged AND l.item_count > 0 AND l.calculated IS NOT NULL GROUP BY ALL),
costs AS (
  SELECT s.*, round(pallets * (SELECT CASE WHEN count(*) = 1 THEN min(pallet_rate) END FROM store_rate_card_load c
                               WHERE c.store_name = s.store_name), 2)::DECIMAL(18,4) AS coldchain_cost FROM stores s)
SELECT *, linehaul_cost - coldchain_cost AS saving FROM costs
