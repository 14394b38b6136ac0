-- Why billed lines matched no transfer order, and the order they most likely mean.
WITH lines AS (
  SELECT 'SALES' AS kind, path, row_no AS line_no, reference AS order_key FROM sales_invoice_audit WHERE NOT tor_matched
  UNION ALL SELECT 'CONSIGNMENT', path, row_no, reference FROM consignment_invoice_audit WHERE NOT tor_matched
  UNION ALL SELECT 'LINEHAUL', path, line_no, replace(consignment_no, 'PB', '') FROM linehaul_invoice_audit
            WHERE NOT tor_matched),
forms AS (SELECT upper(regexp_replace(tor_no, '[^0-9A-Za-z]', '', 'g')) AS form, min(tor_no) AS tor_no,
                 count(DISTINCT tor_no) AS n FROM transfer_orders GROUP BY form),
caused AS (
  SELECT l.*, f.tor_no AS alike, f.n,
         CASE WHEN coalesce(regexp_replace(order_key, '[^0-9A-Za-z]', '', 'g'), '') = '' THEN 'BLANK'
              WHEN t.known THEN 'NOT CHECKED' WHEN NOT t.known THEN 'UNKNOWN PLACE'
              WHEN order_key IN (SELECT tor_no FROM transfer_orders) THEN 'REPEATED'
              WHEN f.form IS NOT NULL THEN 'SPELLING' ELSE 'MISSING' END AS cause
  FROM lines l LEFT JOIN transfer_order_lookup t ON t.tor_no = l.order_key
  LEFT JOIN forms f ON f.form = upper(regexp_replace(l.order_key, '[^0-9A-Za-z]', '', 'g'))),
suggested AS (
  SELECT kind, path, line_no, order_key, cause,
         CASE WHEN cause IN ('NOT CHECKED', 'UNKNOWN PLACE', 'REPEATED') THEN order_key
              WHEN cause = 'SPELLING' AND n = 1 THEN alike END AS suggested_tor_no
  FROM caused)
SELECT s.*, coalesce(t.known, false) AS would_match
FROM suggested s LEFT JOIN transfer_order_lookup t ON t.tor_no = s.suggested_tor_no
