-- Ordered form fields of every OCR page: key words and the words (or ticks)
-- of the block named by the key's last VALUE id.
WITH p AS (SELECT DISTINCT ON (path, page) path, page, blocks FROM ocr_pages),
b AS (SELECT path, page, unnest(blocks) AS b, generate_subscripts(blocks, 1) AS pos FROM p),
bl AS (SELECT path, page, pos, b.Id AS id, b.BlockType AS type, b.Text AS text, b.SelectionStatus AS sel,
              coalesce(list_contains(b.EntityTypes, 'KEY'), false) AS is_key,
              flatten(list_transform(list_filter(coalesce(b.Relationships, []), lambda r: r.Type = 'CHILD'),
                                     lambda r: coalesce(r.Ids, []))) AS kids,
              flatten(list_transform(list_filter(coalesce(b.Relationships, []), lambda r: r.Type = 'VALUE'),
                                     lambda r: coalesce(r.Ids, []))) AS vals
       FROM b),
links AS (SELECT path, page, id AS parent_id, unnest(kids) AS child_id, generate_subscripts(kids, 1) AS child_pos
          FROM bl WHERE type = 'KEY_VALUE_SET'),
pieces AS (SELECT l.path, l.page, l.parent_id, l.child_pos,
                  CASE WHEN c.type = 'WORD' THEN c.text || ' ' END AS key_piece,
                  CASE WHEN c.type = 'WORD' THEN c.text || ' '
                       WHEN c.type = 'SELECTION_ELEMENT' AND c.sel = 'SELECTED' THEN 'X ' END AS value_piece
           FROM links l JOIN bl c ON c.path = l.path AND c.page = l.page AND c.id = l.child_id),
texts AS (SELECT path, page, parent_id,
                 string_agg(key_piece, '' ORDER BY child_pos) AS key_text,
                 string_agg(value_piece, '' ORDER BY child_pos) AS value_text
          FROM pieces GROUP BY path, page, parent_id),
keys AS (SELECT path, page, id, vals[-1] AS value_id,
                row_number() OVER (PARTITION BY path, page ORDER BY pos) AS key_no
         FROM bl WHERE type = 'KEY_VALUE_SET' AND is_key)
SELECT k.path, k.page, k.key_no::INTEGER AS key_no, coalesce(kt.key_text, '') AS key,
       coalesce(vt.value_text, '') AS value
FROM keys k
LEFT JOIN texts kt ON kt.path = k.path AND kt.page = k.page AND kt.parent_id = k.id
LEFT JOIN texts vt ON vt.path = k.path AND vt.page = k.page AND vt.parent_id = k.value_id
