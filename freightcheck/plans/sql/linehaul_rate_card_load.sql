-- One rate per receiver postcode and weight break of the linehaul card.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM rate_card_sheets
           WHERE path = 'ratecards/linehaul_rates.xlsx' AND sheet = 'Rates'),
b AS (SELECT row_no, unnest(cells) AS v, generate_subscripts(cells, 1) AS j FROM r WHERE row_no IN (1, 2)),
cols AS (SELECT j, max(CASE WHEN row_no = 1 THEN try_cast(trim(v) AS DECIMAL(14,4)) END) AS lo,
                   max(CASE WHEN row_no = 2 THEN try_cast(trim(v) AS DECIMAL(14,4)) END) AS hi
         FROM b GROUP BY j),
k AS (SELECT j, lo, hi, row_number() OVER (ORDER BY j) - 1 AS break_no FROM cols
      WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT r.row_no AS card_row, try_cast(trim(r.cells[3]) AS INTEGER) AS postcode, k.break_no::INTEGER AS break_no,
       k.lo, k.hi, try_cast(trim(r.cells[k.break_no + 4]) AS DECIMAL(10,5)) AS rate
FROM r, k WHERE r.row_no >= 4 AND k.break_no >= 1
