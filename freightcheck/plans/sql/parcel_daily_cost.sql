-- Mean re-priced tax-inclusive parcel cost per origin and billing date.
SELECT from_state AS origin_state, billing_date,
       coalesce((((2 * sum((calculated_amt_incl_tax) * 10000)::HUGEINT + 100 * count(calculated_amt_incl_tax)) // (200 * count(calculated_amt_incl_tax))) / 100), 0)::DECIMAL(18,4) AS avg_cost
FROM parcel_invoice_audit parcel WHERE from_state IN ('NSW','VIC','QLD','WA','SA','TAS','NT','ACT') AND billing_date IS NOT NULL
GROUP BY ALL
