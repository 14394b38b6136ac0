-- Order numbers exported exactly once, with depot state and store state and name.
WITH once AS (SELECT tor_no, min(from_code) AS from_code, min(to_code) AS to_code
              FROM transfer_orders GROUP BY tor_no HAVING count(*) = 1),
d AS (SELECT dc_no, min(state) AS source FROM depots GROUP BY dc_no),
s AS (SELECT store_no, min(upper(state)) AS dest_state, min(upper(store_name)) AS store_name
      FROM stores GROUP BY store_no)
SELECT tor_no, from_code, to_code, d.source, s.dest_state, s.store_name,
       (d.dc_no IS NOT NULL AND s.store_no IS NOT NULL) AS known
FROM once LEFT JOIN d ON once.from_code = d.dc_no LEFT JOIN s ON once.to_code = s.store_no
