-- Per parcel invoice: summary agreeing on both tax bases.
WITH per AS (
  SELECT path,
         bool_or(NOT coalesce(article_id_matched, false)) AS tor_missing,
         false AS route_missing,
         count(*) FILTER (WHERE coalesce(abs(amt_incl_tax - calculated_amt_incl_tax) <= 0.01, false) AND coalesce(abs(amt_excl_tax - calculated_amt_excl_tax) <= 0.01, false) AND rate_matched AND article_id_matched) AS matched,
         count(*) FILTER (WHERE true) AS counted,
         sum(CASE WHEN rate_matched THEN amt_incl_tax END) AS total,
         sum(CASE WHEN rate_matched AND amt_incl_tax - calculated_amt_incl_tax > 0 THEN amt_incl_tax - calculated_amt_incl_tax END) AS over,
         sum(CASE WHEN rate_matched AND amt_incl_tax - calculated_amt_incl_tax < 0 THEN calculated_amt_incl_tax - amt_incl_tax END) AS under
  FROM parcel_invoice_audit GROUP BY path)
SELECT r.invoice_type, r.invoice_id, r.invoice_path,
       CASE WHEN coalesce(tor_missing, false) THEN 'Article ID Not found' ELSE 'Article ID FOUND' END AS tor_status,
       'Not Validated' AS delivery_route,
       coalesce(matched, 0)::BIGINT AS matched_line_items, coalesce(counted, 0)::BIGINT AS total_line_items,
       round(coalesce(per.total, 0), 2)::DECIMAL(18,4) AS total_amount,
       round(coalesce(over, 0), 2)::DECIMAL(18,4) AS over_charged,
       round(coalesce(under, 0), 2)::DECIMAL(18,4) AS under_charged
FROM invoice_register r LEFT JOIN per ON per.path = r.invoice_path
WHERE r.invoice_type = 'PARCEL'
