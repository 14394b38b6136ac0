-- Typed store rows of the cold-chain store rate card.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM rate_card_sheets
           WHERE path = 'ratecards/coldchain_store_rates.xlsx' AND sheet = 'Rates'),
h AS (SELECT path, list_position(cells, 'STORE NAME') AS at FROM r WHERE row_no = 0)
SELECT row_no AS card_row, cells[1] AS state, upper(cells[3]) AS zone, upper(cells[h.at]) AS store_name,
       try_cast(trim(cells[8]) AS DECIMAL(10,5)) AS pallet_rate
FROM r JOIN h USING (path) WHERE row_no > 0
