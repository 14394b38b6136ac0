-- Linehaul invoice header fields: for each key pattern the value of the first
-- matching key in page then key order, else ''.
WITH f AS (SELECT path,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Invoice Number'))) AS invoice_number,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Invoice Date '))) AS invoice_date,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Account'))) AS account,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('ABN Number '))) AS abn_number,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Tax Invoice'))) AS invoice_address,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('GST Exclusive'))) AS total,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Accounts: '))) AS account_no,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('Due Date:'))) AS due_date,
        arg_min(value, (page, key_no)) FILTER (WHERE contains(lower(key), lower('BSB: '))) AS bsb
      FROM ocr_key_values kv GROUP BY path)
SELECT path,
       try_cast(nullif(regexp_extract(coalesce(invoice_number, ''), '\d+', 0), '') AS BIGINT) AS invoice_id,
       try_strptime(trim(coalesce(invoice_date, '')), '%d %b %Y')::DATE AS invoice_date,
       coalesce(account, '') AS account, coalesce(abn_number, '') AS abn_number,
       coalesce(invoice_address, '') AS invoice_address,
       try_cast(regexp_replace(coalesce(total, ''), '[^0-9.]', '', 'g') AS DECIMAL(18,4)) AS total,
       coalesce(account_no, '') AS account_no,
       try_strptime(trim(coalesce(due_date, '')), '%d %b %Y')::DATE AS due_date,
       coalesce(bsb, '') AS bsb
FROM f
