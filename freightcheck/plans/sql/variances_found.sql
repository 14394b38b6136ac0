-- Billed total, over- and under-charge per carrier over rated lines.
WITH elig AS (
  SELECT 'LINEHAUL' AS carrier, excl_gst AS billed, calculated AS expected, source_state AS o, dest_state AS d
  FROM linehaul_invoice_audit lh WHERE rate_matched AND NOT is_demurraged
  UNION ALL
  SELECT 'PARCEL', amt_incl_tax, calculated_amt_incl_tax, from_state, to_state FROM parcel_invoice_audit parcel WHERE rate_matched
  UNION ALL
  SELECT 'COLDCHAIN', base_charges + fuel_charges, pallet_calculated + carton_calculated, source, destination
  FROM consignment_invoice_audit cons WHERE rate_matched),
states(s) AS (VALUES ('NSW'), ('VIC'), ('QLD'), ('WA'), ('SA'), ('TAS'), ('NT'), ('ACT'))
SELECT c.carrier, m.measure,
       round(coalesce(CASE m.measure WHEN 'Invoice Total Amount' THEN (SELECT sum(billed) FROM elig e WHERE e.carrier = c.carrier)
                                     WHEN 'OverCharged' THEN (SELECT sum(billed - expected) FROM elig e WHERE e.carrier = c.carrier AND billed - expected > 0)
                                     ELSE (SELECT sum(expected - billed) FROM elig e WHERE e.carrier = c.carrier AND billed - expected < 0) END, 0), 2)::DECIMAL(18,4) AS amount
FROM (VALUES ('LINEHAUL'), ('PARCEL'), ('COLDCHAIN')) c(carrier),
     (VALUES ('Invoice Total Amount'), ('OverCharged'), ('UnderCharged')) m(measure)
