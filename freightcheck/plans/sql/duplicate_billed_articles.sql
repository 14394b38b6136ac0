-- Parcel articles billed on more than one kept line.
SELECT article_id, count(*)::BIGINT AS line_count, count(DISTINCT path)::BIGINT AS invoice_count,
       sum(amt_incl_tax)::DECIMAL(18,4) AS billed_total, min(billing_date) AS first_billing_date,
       max(billing_date) AS last_billing_date
FROM parcel_line_extract lines WHERE article_id IS NOT NULL GROUP BY article_id HAVING count(*) >= 2
