-- Carton price per zone and lane as a ratio of sums.
SELECT source AS origin_state, destination AS dest_state, CASE WHEN zone = '' THEN '0' ELSE zone END AS zone_label,
       round(sum(carton_calculated) / nullif(sum(carton_count), 0), 2)::DECIMAL(18,4) AS avg_carton_price
FROM consignment_invoice_audit cons WHERE carton_calculated > 0 AND source IN ('NSW','VIC','QLD','WA','SA','TAS','NT','ACT')
  AND destination IN ('NSW','VIC','QLD','WA','SA','TAS','NT','ACT')
GROUP BY ALL
