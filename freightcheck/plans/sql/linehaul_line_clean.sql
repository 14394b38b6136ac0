-- Typed linehaul lines: cleaned amount, measures, postcode, order key and flags.
WITH t AS (SELECT path, line_no,
        CASE WHEN excl_gst IS NULL OR trim(excl_gst) = '' THEN 0::DECIMAL(18,4)
             ELSE round(try_cast(regexp_replace(excl_gst, '[^0-9.]', '', 'g') AS DECIMAL(30,8)), 2)::DECIMAL(18,4)
        END AS excl_gst,
        CASE WHEN item_count IS NULL OR trim(item_count) = '' THEN 0 ELSE try_cast(trim(item_count) AS DECIMAL(14,4)) END AS item_count,
        CASE WHEN weight IS NULL OR trim(weight) = '' THEN 0 ELSE try_cast(trim(weight) AS DECIMAL(14,4)) END AS weight,
        CASE WHEN cube IS NULL OR trim(cube) = '' THEN 0 ELSE try_cast(trim(cube) AS DECIMAL(14,4)) END AS cube,
        coalesce(contains(goods_description, 'WAIT'), false) AS is_demurrage,
        try_cast(trim(string_split(dest_zone, ',')[2]) AS INTEGER) AS dest_postal_code,
        replace(consignment_no, 'PB', '') AS order_key
      FROM linehaul_line_extract x)
SELECT path, line_no, excl_gst, excl_gst IS NOT NULL AS amount_ok, item_count, weight, cube,
       weight IS NOT NULL AND cube IS NOT NULL AS measures_ok, is_demurrage, dest_postal_code, order_key
FROM t
