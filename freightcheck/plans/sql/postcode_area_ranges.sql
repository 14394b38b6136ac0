-- Inclusive postcode ranges of each parcel area, in sheet order.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM rate_card_sheets
           WHERE path = 'ratecards/parcel_rates_nsw.xlsx' AND sheet = 'NSW Area Definitions' AND row_no > 0),
p AS (SELECT row_no AS area_row, cells[1] AS area, unnest(string_split(cells[2], ',')) AS piece,
             generate_subscripts(string_split(cells[2], ','), 1) AS piece_no FROM r),
q AS (SELECT area_row, piece_no, area, regexp_replace(piece, '\s', '', 'g') AS sq FROM p)
SELECT area_row, piece_no::INTEGER AS piece_no, area,
       try_cast(CASE WHEN contains(sq, '-') THEN split_part(sq, '-', 1) ELSE sq END AS INTEGER) AS lo,
       try_cast(CASE WHEN contains(sq, '-') THEN substr(sq, strpos(sq, '-') + 1) ELSE sq END AS INTEGER) AS hi
FROM q
WHERE lo IS NOT NULL AND hi IS NOT NULL
