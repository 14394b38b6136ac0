-- Parcel tier rates per key and tax basis, first sheet row winning.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM rate_card_sheets
           WHERE path = 'ratecards/parcel_rates_nsw.xlsx' AND sheet = 'NSW_Rates'),
h AS (SELECT path, list_position(cells, 'STATE TYPE') AS st, list_position(cells, 'LDGEMENT') AS lg,
             list_position(cells, 'RATE') AS ra, list_position(cells, 'GST_INCLUSIVE') AS gi
      FROM r WHERE row_no = 0),
t AS (
  SELECT row_no, cells[st] AS state_type, cells[lg] AS lodgement, cells[ra] AS origin_area,
         try_cast(trim(cells[gi]) AS INTEGER) AS gst_inclusive,
         try_cast(trim(cells[3]) AS DECIMAL(10,5)) AS tier_0_5, try_cast(trim(cells[4]) AS DECIMAL(10,5)) AS tier_1,
         try_cast(trim(cells[5]) AS DECIMAL(10,5)) AS tier_3, try_cast(trim(cells[6]) AS DECIMAL(10,5)) AS tier_5,
         try_cast(trim(cells[7]) AS DECIMAL(10,5)) AS base, try_cast(trim(cells[9]) AS DECIMAL(10,5)) AS per_kg
  FROM r JOIN h USING (path) WHERE row_no > 0),
w AS (SELECT *, row_number() OVER (PARTITION BY state_type, lodgement, origin_area, gst_inclusive ORDER BY row_no) AS k
      FROM t)
SELECT state_type, lodgement, origin_area, gst_inclusive, tier_0_5, tier_1, tier_3, tier_5, base, per_kg
FROM w WHERE k = 1
