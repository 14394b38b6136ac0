-- State type and lodgement for each (origin area, destination area) cell.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM rate_card_sheets
           WHERE path = 'ratecards/parcel_rates_nsw.xlsx' AND sheet = 'NSW Zone Definitions'),
o AS (SELECT unnest(cells) AS origin_area, generate_subscripts(cells, 1) AS j FROM r WHERE row_no = 0),
c AS (SELECT row_no, cells[1] AS dest_area, unnest(cells) AS text, generate_subscripts(cells, 1) AS j
      FROM r WHERE row_no > 0)
SELECT origin_area, dest_area,
       CASE WHEN strpos(text, ',') > 0 THEN substr(text, 1, strpos(text, ',') - 1) ELSE text END AS state_type,
       CASE WHEN strpos(text, ',') > 0 THEN substr(text, strpos(text, ',') + 1) END AS lodgement
FROM c JOIN o USING (j)
WHERE j >= 2 AND text IS NOT NULL
