-- Invoice number (first digit run of the first cover line mentioning
-- 'Invoice') and sales-only stated total of each cold-chain workbook.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM sheet_rows),
cover AS (
  SELECT path, arg_min(cells[2], row_no) FILTER (WHERE cells[2] LIKE '%Invoice%') AS inv
  FROM r WHERE sheet = 'Cover' GROUP BY path),
sale AS (SELECT path, arg_max(cells[6], row_no) AS tot FROM r WHERE sheet = 'Sale Orders' GROUP BY path)
SELECT cover.path,
       try_cast(nullif(regexp_extract(inv, '\d+', 0), '') AS BIGINT) AS invoice_id,
       try_cast(trim(sale.tot) AS DECIMAL(18,4)) AS total
FROM cover LEFT JOIN sale USING (path)
