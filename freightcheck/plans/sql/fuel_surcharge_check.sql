-- Median of billed amount over price before surcharge, per month.
WITH card AS (SELECT * FROM linehaul_rate_card_load WHERE postcode IN (
                SELECT postcode FROM linehaul_rate_card_load GROUP BY postcode HAVING count(DISTINCT card_row) = 1)),
kilos AS (SELECT path, line_no, excl_gst, dest_postal_code, greatest(weight * 1000, cube * 250) AS kg
          FROM linehaul_line_clean WHERE amount_ok AND measures_ok AND NOT is_demurrage),
factors AS (
  SELECT k.path, k.line_no, any_value(k.excl_gst)::DOUBLE / (arg_max(c.rate, c.break_no) * any_value(k.kg))::DOUBLE AS factor
  FROM kilos k JOIN card c ON c.postcode = k.dest_postal_code AND k.kg BETWEEN c.lo AND c.hi
  GROUP BY k.path, k.line_no HAVING arg_max(c.rate, c.break_no) * any_value(k.kg) <> 0)
SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS line_count, median(factor) AS billed_factor,
       CASE month(any_value(invoice_date)) WHEN 3 THEN 1.0642 WHEN 4 THEN 1.1062 WHEN 5 THEN 1.0861 WHEN 6 THEN 1.1359
            ELSE 1 END::DOUBLE AS scheduled_factor
FROM factors JOIN linehaul_invoice_header USING (path)
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1
