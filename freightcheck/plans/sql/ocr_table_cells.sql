-- Every OCR table rebuilt as rows of cell text, columns 1 to the table's
-- highest column index.
WITH p AS (SELECT DISTINCT ON (path, page) path, page, blocks FROM ocr_pages),
b AS (SELECT path, page, unnest(blocks) AS b, generate_subscripts(blocks, 1) AS pos FROM p),
bl AS (SELECT path, page, pos, b.Id AS id, b.BlockType AS type, b.Text AS text, b.SelectionStatus AS sel,
              b.RowIndex AS ri, b.ColumnIndex AS ci,
              flatten(list_transform(list_filter(coalesce(b.Relationships, []), lambda r: r.Type = 'CHILD'),
                                     lambda r: coalesce(r.Ids, []))) AS kids
       FROM b),
links AS (SELECT path, page, id AS parent_id, type AS parent_type, unnest(kids) AS child_id,
                 generate_subscripts(kids, 1) AS child_pos
          FROM bl WHERE type IN ('CELL', 'TABLE')),
cell_text AS (
  SELECT l.path, l.page, l.parent_id,
         string_agg(CASE WHEN c.type = 'WORD' THEN c.text ELSE c.sel END, ' ' ORDER BY l.child_pos) AS text
  FROM links l JOIN bl c ON c.path = l.path AND c.page = l.page AND c.id = l.child_id
  WHERE l.parent_type = 'CELL' AND c.type IN ('WORD', 'SELECTION_ELEMENT')
  GROUP BY l.path, l.page, l.parent_id),
tables AS (SELECT path, page, id, row_number() OVER (PARTITION BY path, page ORDER BY pos) AS table_no
           FROM bl WHERE type = 'TABLE'),
grid AS (
  SELECT t.path, t.page, t.table_no, l.child_pos, c.ri, c.ci, coalesce(ct.text, '') AS text
  FROM tables t
  JOIN links l ON l.path = t.path AND l.page = t.page AND l.parent_id = t.id
  JOIN bl c ON c.path = l.path AND c.page = l.page AND c.id = l.child_id AND c.type = 'CELL'
  LEFT JOIN cell_text ct ON ct.path = c.path AND ct.page = c.page AND ct.parent_id = c.id),
w AS (SELECT *, max(ci) OVER (PARTITION BY path, page, table_no) AS width FROM grid),
firsts AS (SELECT path, page, table_no, ri, ci, arg_min(text, child_pos) AS text, max(width) AS width
           FROM w WHERE ri IS NOT NULL GROUP BY ALL),
rows AS (SELECT path, page, table_no, ri, max(width) AS width, map(list(ci), list(text)) AS m
         FROM firsts WHERE ci IS NOT NULL GROUP BY ALL
         UNION ALL
         SELECT path, page, table_no, ri, max(width), map([], []) FROM firsts GROUP BY ALL
         HAVING count(ci) = 0)
SELECT path, page, table_no::INTEGER AS table_no, ri::INTEGER AS row_index,
       CASE WHEN coalesce(width, 0) >= 1
            THEN list_transform(range(1, width + 1), lambda j: m[j])
            ELSE [] END AS cells
FROM rows
