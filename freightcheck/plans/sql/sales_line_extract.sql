-- Typed sales lines: every Sale Orders row after the banner and header and
-- before the path's last (total) row.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM sheet_rows WHERE sheet = 'Sale Orders'),
last AS (SELECT path, max(row_no) AS last_row FROM r GROUP BY path)
SELECT r.path, r.row_no,
       coalesce(try_strptime(cells[1], '%Y-%m-%d'), try_strptime(cells[1], '%d/%m/%Y'))::DATE AS date_added,
       cells[2] AS sale_id, cells[3] AS reference, cells[4] AS delivery_name, cells[5] AS charge_description,
       try_cast(trim(cells[6]) AS DECIMAL(18,4)) AS charge
FROM r JOIN last USING (path)
WHERE r.row_no >= 2 AND r.row_no < last.last_row
