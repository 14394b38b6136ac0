-- Consignment records with the description, base and fuel of the last charge
-- row before the next record.
WITH r AS (SELECT DISTINCT path, sheet, sheet_no, row_no, cells FROM sheet_rows
           WHERE sheet = 'Consignments and Manifests' AND row_no <> 0),
k AS (
  SELECT path, row_no, cells, upper(cells[1]) AS c0 FROM r
  WHERE NOT list_bool_and(list_transform(cells, lambda x: x IS NULL OR trim(x) = ''))),
f AS (
  SELECT *, (contains('RATES', c0) OR contains('MISC', c0)) AS is_charge FROM k
  WHERE c0 IS NOT NULL AND c0 <> 'REFERENCE'
    AND NOT (contains(c0, 'MANIFEST ') OR contains(c0, 'AUTO') OR contains(c0, 'TOTAL')
             OR contains(c0, 'FUEL') OR contains(c0, 'BASE'))),
o AS (
  SELECT *, max(CASE WHEN NOT is_charge THEN row_no END)
            OVER (PARTITION BY path ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM f),
c AS (
  SELECT path, owner,
         arg_max(coalesce(cells[3], ''), row_no) AS charge_description,
         arg_max(coalesce(try_cast(trim(cells[len(cells) - 1]) AS DECIMAL(18,4)), 0), row_no) AS base_charges,
         arg_max(coalesce(try_cast(trim(cells[len(cells)]) AS DECIMAL(18,4)), 0), row_no) AS fuel_charges
  FROM o WHERE is_charge AND owner IS NOT NULL GROUP BY path, owner)
SELECT o.path, o.row_no, c0 AS reference, cells[2] AS customer_name, cells[3] AS suburb,
       try_strptime(cells[4], '%Y-%m-%d')::DATE AS delivery_date,
       try_cast(trim(cells[5]) AS DECIMAL(14,4)) AS carton_count,
       try_cast(trim(cells[6]) AS DECIMAL(14,4)) AS pallet_count,
       coalesce(c.charge_description, '') AS charge_description,
       coalesce(c.base_charges, 0) AS base_charges,
       coalesce(c.fuel_charges, 0) AS fuel_charges
FROM o LEFT JOIN c ON o.path = c.path AND o.row_no = c.owner
WHERE NOT is_charge
