-- Audited sales lines: charge text re-priced from its (quantity, price,
-- subtotal) triples and the transfer order and store route matched.
WITH p AS (
  SELECT l.*, h.invoice_id,
         list_transform(regexp_extract_all(coalesce(charge_description, ''), '\d+(\.\d+)?'),
                        lambda s: try_cast(s AS DECIMAL(20,6))) AS nums
  FROM sales_line_extract l JOIN cold_chain_invoice_header h USING (path) WHERE h.invoice_id IS NOT NULL),
q AS (
  SELECT *, len(nums) % 3 <> 1 AS priced,
         coalesce(list_sum(list_transform(range(0, len(nums)),
             lambda i: CASE WHEN i % 3 = 0 AND i + 1 < len(nums) THEN nums[i + 1] * nums[i + 2] ELSE 0 END)), 0)
           AS total
  FROM p)
SELECT 'COLDCHAIN' AS invoice_type, q.invoice_id, q.path, q.row_no, q.date_added, q.sale_id, q.reference,
       q.delivery_name, q.charge_description, q.charge,
       CASE WHEN priced THEN total::DECIMAL(18,4) ELSE 0 END AS calculated,
       priced AS rate_matched,
       coalesce(tor.known, false) AS tor_matched,
       coalesce(tor.known, false) AND coalesce(contains(upper(q.delivery_name), tor.store_name), false) AS route_matched,
       CASE WHEN coalesce(tor.known, false) THEN tor.source ELSE '' END AS source,
       CASE WHEN coalesce(tor.known, false) THEN tor.dest_state ELSE '' END AS destination,
       '' AS description
FROM q LEFT JOIN transfer_order_lookup tor ON q.reference = tor.tor_no
