-- Order report rows below each report's 'Order Number' header row.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM sheet_rows WHERE sheet = 'Order Report'),
h AS (SELECT path, min(row_no) AS hr FROM r WHERE cells[1] = 'Order Number' GROUP BY path)
SELECT r.path, r.row_no, cells[1] AS order_number, cells[2] AS awb,
       try_cast(trim(cells[3]) AS INTEGER) AS destination_postcode
FROM r JOIN h USING (path) WHERE r.row_no > h.hr
