-- Registered invoices per carrier in a fixed order.
SELECT c.position, c.carrier, count(r.invoice_path)::BIGINT AS invoice_count
FROM (VALUES (1, 'LINEHAUL'), (2, 'PARCEL'), (3, 'COLDCHAIN')) c(position, carrier)
LEFT JOIN invoice_register r ON r.invoice_type = c.carrier GROUP BY c.position, c.carrier
