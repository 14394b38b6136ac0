-- Parcel lines inside NSW with positive billed weight; columns by header name.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM sheet_rows WHERE sheet = 'Invoice Detail'),
h AS (SELECT path, list_transform(cells, lambda x: upper(x)) AS hc FROM r WHERE row_no = 0),
l AS (
  SELECT r.path, r.row_no,
    r.cells[list_position(hc, 'CUSTOMER')] AS customer,
    r.cells[list_position(hc, 'REGION')] AS region,
    r.cells[list_position(hc, 'FROM STATE')] AS from_state,
    r.cells[list_position(hc, 'TO STATE')] AS to_state,
    try_cast(trim(r.cells[list_position(hc, 'FROM POSTAL CODE')]) AS INTEGER) AS from_postal_code,
    try_cast(trim(r.cells[list_position(hc, 'TO POSTAL CODE')]) AS INTEGER) AS to_postal_code,
    try_cast(trim(r.cells[list_position(hc, 'AMOUNT INCL TAX')]) AS DECIMAL(18,4)) AS amt_incl_tax,
    try_cast(trim(r.cells[list_position(hc, 'AMOUNT EXCL TAX')]) AS DECIMAL(18,4)) AS amt_excl_tax,
    r.cells[list_position(hc, 'CONSIGNMENT ID')] AS consignment_id,
    r.cells[list_position(hc, 'ARTICLE ID')] AS article_id,
    try_strptime(r.cells[list_position(hc, 'BILLING DATE')], '%Y-%m-%d')::DATE AS billing_date,
    try_cast(trim(r.cells[list_position(hc, 'BILLED WEIGHT')]) AS DECIMAL(14,4)) AS billed_weight,
    try_cast(trim(r.cells[list_position(hc, 'INVOICE NO')]) AS BIGINT) AS invoice_id
  FROM r JOIN h USING (path) WHERE r.row_no <> 0)
SELECT * FROM l WHERE from_state = 'NSW' AND to_state = 'NSW' AND billed_weight > 0
