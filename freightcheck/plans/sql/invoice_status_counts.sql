-- Invoice counts per carrier and current status, zeros included, plus totals.
SELECT c.t AS invoice_type, s.s AS status, count(cur.invoice_path)::BIGINT AS invoice_count
FROM (VALUES ('COLDCHAIN'), ('LINEHAUL'), ('PARCEL')) c(t)
CROSS JOIN (VALUES ('PENDING'), ('PERMISSION'), ('APPROVED'), ('REJECTED')) s(s)
LEFT JOIN invoice_status_apply cur ON cur.invoice_type = c.t AND cur.status = s.s GROUP BY c.t, s.s
UNION ALL
SELECT c.t, 'Total invoices', count(cur.invoice_path)::BIGINT
FROM (VALUES ('COLDCHAIN'), ('LINEHAUL'), ('PARCEL')) c(t) LEFT JOIN invoice_status_apply cur ON cur.invoice_type = c.t GROUP BY c.t
