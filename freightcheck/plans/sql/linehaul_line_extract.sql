-- Linehaul charge lines stacked over pages and tables, after the first
-- 'Collection Date' header row, without repeated headers and the last three rows.
WITH h AS (SELECT path, min((page, table_no, row_index)) AS hp, arg_min(cells[1], (page, table_no, row_index)) AS h0
      FROM ocr_table_cells tc WHERE contains(cells[1], 'Collection Date') GROUP BY path),
body AS (SELECT tc.* FROM ocr_table_cells tc JOIN h USING (path)
         WHERE (page, table_no, row_index) > hp AND NOT coalesce(cells[1] = h0, false)),
n AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY page, table_no, row_index) AS line_no,
             count(*) OVER (PARTITION BY path) AS total FROM body)
SELECT path, line_no::INTEGER AS line_no, cells[1] AS collection_date, cells[2] AS trip_code,
       cells[3] AS consignment_no, cells[4] AS origin, cells[5] AS destination, cells[6] AS dest_zone,
       cells[7] AS goods_description, cells[8] AS item_count, cells[9] AS weight, cells[10] AS cube,
       cells[11] AS excl_gst
FROM n WHERE line_no <= total - 3
