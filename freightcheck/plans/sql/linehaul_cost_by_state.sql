-- Mean re-priced linehaul cost per destination state, every state listed.
SELECT s.state, coalesce((((2 * sum((lh.calculated) * 10000)::HUGEINT + 100 * count(lh.calculated)) // (200 * count(lh.calculated))) / 100), 0)::DECIMAL(18,4) AS avg_cost
FROM (VALUES ('NSW'), ('VIC'), ('QLD'), ('WA'), ('SA'), ('TAS'), ('NT'), ('ACT')) s(state)
LEFT JOIN linehaul_invoice_audit lh ON lh.dest_state = s.state GROUP BY s.state
