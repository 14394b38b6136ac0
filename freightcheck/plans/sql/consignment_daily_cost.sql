-- Mean re-priced cost per consignment per origin and delivery date.
SELECT source AS origin_state, delivery_date,
       coalesce((((2 * sum((pallet_calculated + carton_calculated) * 10000)::HUGEINT + 100 * count(pallet_calculated + carton_calculated)) // (200 * count(pallet_calculated + carton_calculated))) / 100), 0)::DECIMAL(18,4) AS avg_cost
FROM consignment_invoice_audit cons WHERE source IN ('NSW','VIC','QLD','WA','SA','TAS','NT','ACT') AND delivery_date IS NOT NULL
GROUP BY ALL
